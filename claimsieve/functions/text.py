"""Locale-independent formatting of identifiers and report text."""

import itertools
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    format_number,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    reflect,
    regexp_replace,
    when,
)

from claimsieve.functions.measures import ColumnOrName, as_column

NO_LABEL = "-"


def format_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Format an ID as a prefix and a number zero-padded to at least `width`: PROV007, PROV1000."""
    digits = as_column(number).cast("string")
    return concat(lit(prefix), lpad(digits, greatest(length(digits), lit(width)), "0"))


def join_labels(
    labelled_flags: Iterable[tuple[str, ColumnOrName]], separator: str
) -> Column:
    """Join the labels of true flags in order, or return `-` if none. Flags must be non-null."""
    labels, flags = zip(*labelled_flags)
    # Precompute the few possible strings, then index into them using the row's flags as a bitmask.
    combinations = itertools.product((False, True), repeat=len(flags))
    texts = [
        separator.join(itertools.compress(labels, mask)) or NO_LABEL
        for mask in combinations
    ]
    index = sum(
        as_column(flag).cast("int") * 2**bit for bit, flag in enumerate(flags[::-1])
    )
    return get(lit(texts), index)


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase NFKD form, removing combining marks and whitespace."""
    # Spark has no Unicode decomposition function, but bundles ICU for its collations.
    normalizer = lit("com.ibm.icu.text.Normalizer")
    text = as_column(name)
    decomposed = reflect(normalizer, lit("decompose"), text, lit(True))
    stripped = regexp_replace(decomposed, r"[\p{M}\p{IsWhite_Space}]", "")
    return when(text.isNotNull(), lower(stripped))


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, such as `12,000`."""
    return format_number(count, 0)


def rupiah_text(amount: ColumnOrName) -> Column:
    """Format an amount as whole rupiah, such as `Rp 1,234,000`, rounding half to even."""
    return concat(lit("Rp "), format_number(bround(amount, 0), 0))


def percent_text(percent: ColumnOrName) -> Column:
    """Format a percentage to one decimal place, such as `10.3%`, rounding half to even."""
    return concat(format_number(bround(percent, 1), 1), lit("%"))
