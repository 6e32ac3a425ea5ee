"""Column expressions for splitting, quoting and casting CSV fields."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    convert_timezone,
    explode,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    timestamp_add,
    transform,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StructField,
)

# Accepted format for each type. A cast alone would also accept "2025-3", "1d" or "yes".
TYPE_PATTERNS = {
    IntegerType(): r"[+-]?\d+",
    DoubleType(): r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN",
    DateType(): r"\d{4}-\d{2}-\d{2}",
    BooleanType(): r"(?i)true|false",
}

# Timestamp components: year-first date, time of day and UTC offset.
_DATE_PATTERN = r"\d{4}[-/]\d\d?[-/]\d\d?"
_TIME_PATTERN = r"[ T]\d\d?:\d\d(?::\d\d(?:\.\d{1,9})?)?"
_OFFSET_PATTERN = r"Z|[+-](?:0\d|1[0-4])(?::?[0-5]\d)?"

# An opening quote and the text after it, in which quotes are escaped by doubling.
_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'

# An RFC 4180 field: either fully quoted or containing no quotes.
_STRICT_FIELD_PATTERN = f'(?:{_OPEN_QUOTE_PATTERN}"|[^",]*+)'


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting. Quotes not enclosing a field are literal.

    `from_csv` is unsafe on malformed input: it fails the job on a line with too many commas, and a
    single U+FFFF character makes it misparse the lines that follow.
    """
    quote_aware_split = regexp_extract_all(
        concat(record, lit(",")), lit(f'({_OPEN_QUOTE_PATTERN}"|[^,]*+),')
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def count_strict_separators(record: Column) -> Column:
    """Count a record's field delimiters, or return null if its quoting is invalid."""
    is_well_formed = record.rlike(
        rf"\A{_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN})*+\z"
    )
    return when(is_well_formed, size(split_fields(record)) - 1)


def ends_inside_quotes(record: Column) -> Column:
    """Return whether the record's last field has an unclosed quote."""
    leading_fields_pattern = f'(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+'
    return record.contains('"') & record.rlike(
        rf"\A{leading_fields_pattern}{_OPEN_QUOTE_PATTERN}\z"
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unescaped)
        .otherwise(field)
    )


def parse_fields(record: Column) -> Column:
    """Parse a record once into an array of unquoted values, to be indexed with `field_at`.

    All fields are unquoted in a single loop. Unquoting per column would push the generated code
    over the JVM's JIT size limit, so every record would be parsed in interpreted mode.
    """
    unquoted_fields = transform(split_fields(record), unquoted)
    values = when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))
    return with_pushdown_barrier(values)


def field_at(fields_column: str, index: Column | int) -> Column:
    """Return the value at a zero-based index of a `parse_fields` array; null if empty or absent."""
    return nullif(get(fields_column, index), lit(""))


def quote_csv_field(text: Column) -> Column:
    """Format a string as a CSV field, quoting it only if needed. Null becomes an empty field."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def cast_field(text: Column, field: StructField) -> Column:
    """Cast a string to the field's type, returning null if it is not valid for that type."""
    if field.dataType not in TYPE_PATTERNS:
        return text
    value = text.try_cast(field.dataType)
    is_valid = text.rlike(rf"\A({TYPE_PATTERNS[field.dataType]})\z")
    if field.dataType == DoubleType():
        is_valid &= F.abs(value) != math.inf
    return when(is_valid, value)


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a date with an optional time as `timestamp_ntz`, returning null if it is invalid.

    The time defaults to midnight. Timestamps with an offset are converted to UTC, so differences
    between them reflect elapsed time. Dates that are not year-first are ambiguous, so they are
    parsed only with `formats`: Spark datetime patterns such as `d/M/yyyy[ H:mm]`. These are tried
    first, in order.
    """

    def to_timestamp_ntz(value: Column) -> Column:
        return replace(value, lit("/"), lit("-")).try_cast("timestamp_ntz")

    zoned_pattern = rf"\A({_DATE_PATTERN}{_TIME_PATTERN}) ?({_OFFSET_PATTERN})\z"
    local_datetime, offset = (
        regexp_extract(text, zoned_pattern, group) for group in (1, 2)
    )
    utc_timestamp = convert_timezone(
        offset, lit("UTC"), to_timestamp_ntz(local_datetime)
    )
    local_pattern = rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"
    year_first = when(text.rlike(local_pattern), to_timestamp_ntz(text)).when(
        text.rlike(zoned_pattern), utc_timestamp
    )
    return coalesce(
        *[_parse_with_format(text, pattern) for pattern in formats], year_first
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a generator so downstream filters reuse it without recomputing it."""
    return explode(array(value))


def _parse_with_format(text: Column, pattern: str) -> Column:
    """Parse with a datetime pattern, bypassing the session time zone to avoid DST gaps.

    A UTC offset is appended first. If the text parses only without it, it has its own offset.
    """
    as_utc = try_to_timestamp(concat(text, lit("|Z")), lit(f"{pattern}|X"))
    instant = coalesce(as_utc, try_to_timestamp(text, lit(pattern)))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)
