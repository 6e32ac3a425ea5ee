"""Banded bit-parallel edit distance, as a Spark SQL expression.

Only the `2k + 1` central diagonals of the DP matrix can hold a distance of at most `k`. Each column
of that band is encoded as two bit vectors of positive (`rises`) and negative (`falls`) vertical
deltas, and a few word operations compute the next column (Myers, 1999; Hyyrö, 2003).
Characters are Unicode code points.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    encode,
    getbit,
    greatest,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    struct,
    substring,
    when,
)

from claimsieve.llm.corpus import let

# The band and the carry bit from its addition must fit in a signed 64-bit word.
MAX_SUPPORTED_EDITS = 30

# Strings are encoded as UTF-32 for constant-time character access.
_BYTES_PER_CHAR = 4


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance, or `max_edits + 1` if it is larger or an input is null."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_SUPPORTED_EDITS}")
    stripped = let(
        _pair_struct(_encode_utf32(left), _encode_utf32(right)), _strip_common_affixes
    )
    distance = let(stripped, lambda pair: _scan_band(pair["a"], pair["b"], max_edits))
    is_in_band = F.abs(F.length(left) - F.length(right)) <= max_edits
    return when(is_in_band, distance).otherwise(max_edits + 1)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix, in characters."""
    return let(
        _pair_struct(_encode_utf32(left), _encode_utf32(right)),
        lambda pair: _match_length(pair, _min_length(pair), _utf32_substring),
    )


def bigram_parity(text: Column) -> Column:
    """Compute a 64-bit signature where each bigram flips one bit; see `passes_parity_filter`."""

    def compute_parity(wide: Column) -> Column:
        def flip_bit(acc: Column, position: Column) -> Column:
            bit = call_function(
                "shiftleft",
                _long_literal(1),
                F.hash(_utf32_substring(wide, position, 2)),
            )
            return acc.bitwiseXOR(bit)

        return aggregate(
            sequence(lit(0), _utf32_length(wide)), _long_literal(0), flip_bit
        )

    return let(_encode_utf32(text), compute_parity)


def passes_parity_filter(
    left: Column, right: Column, max_edits: Column | int
) -> Column:
    """Check from their parity signatures whether two strings could be within `max_edits`.

    Each edit flips at most four bits. Null signatures always pass.
    """
    return coalesce(bit_count(left.bitwiseXOR(right)) <= 4 * max_edits, lit(True))


def _scan_band(a: Column, b: Column, max_edits: int) -> Column:
    """Slide the band along `b`, tracking the diagonal that ends in the final DP cell."""
    band_mask = _long_literal(2 ** (2 * max_edits + 1) - 1)
    length_diff = _utf32_length(a) - _utf32_length(b)

    def build_match_mask(position: Column) -> Column:
        """Return a mask with bit `max_edits + d` set if `a[position + d]` equals `b[position]`."""
        bits = [
            when(
                (position + shift >= 0)
                & (
                    _utf32_substring(a, position + shift, 1)
                    == _utf32_substring(b, position, 1)
                ),
                _long_literal(1 << (max_edits + shift)),
            ).otherwise(_long_literal(0))
            for shift in range(-max_edits, max_edits + 1)
        ]
        return _bitwise_or_all(*bits)

    def compute_next_column(state: Column, position: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carried = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                vertical_pos
            )
            return _bitwise_or_all(carried, match_mask, vertical_neg).bitwiseAND(
                band_mask
            )

        def advance(diagonal_zero: Column) -> Column:
            horizontal_pos = _bitwise_or_all(
                vertical_neg, bitwise_not(_bitwise_or_all(diagonal_zero, vertical_pos))
            )
            shifted_zero = shiftright(diagonal_zero, 1)
            next_vertical_pos = _bitwise_or_all(
                diagonal_zero.bitwiseAND(vertical_pos),
                bitwise_not(_bitwise_or_all(shifted_zero, horizontal_pos)),
            )
            distance = (
                state["distance"] + 1 - getbit(diagonal_zero, max_edits + length_diff)
            )
            return _dp_column_state(
                next_vertical_pos.bitwiseAND(band_mask),
                shifted_zero.bitwiseAND(horizontal_pos),
                distance,
            )

        next_state = let(
            let(build_match_mask(position), compute_diagonal_zero), advance
        )
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    initial_state = _dp_column_state(
        _long_literal((2 ** (max_edits + 1) - 1) << max_edits),
        _long_literal(0),
        greatest(length_diff, lit(0)),
    )
    final_state = aggregate(
        sequence(lit(0), _utf32_length(b) - 1), initial_state, compute_next_column
    )
    return when(_utf32_length(b) == 0, _utf32_length(a)).otherwise(
        final_state["distance"]
    )


def _strip_common_affixes(pair: Column) -> Column:
    """Strip the common prefix and suffix, which do not affect the edit distance."""

    def slice_from_end(text: Column, offset: Column, length: Column) -> Column:
        return _utf32_substring(text, _utf32_length(text) - offset - length, length)

    def strip_affixes(prefix_len: Column) -> Column:
        def slice_pair(suffix_len: Column) -> Column:
            texts = pair["a"], pair["b"]
            return _pair_struct(
                *[
                    _utf32_substring(
                        text, prefix_len, _utf32_length(text) - prefix_len - suffix_len
                    )
                    for text in texts
                ]
            )

        return let(
            _match_length(pair, _min_length(pair) - prefix_len, slice_from_end),
            slice_pair,
        )

    return let(_match_length(pair, _min_length(pair), _utf32_substring), strip_affixes)


def _match_length(
    pair: Column, max_length: Column, slice_fn: Callable[..., Column]
) -> Column:
    """Binary search for the length over which both strings match, up to `max_length`.

    `slice_fn(text, offset, length)` returns the next substring to compare.
    """

    def extend_match(matched: Column, exponent: Column) -> Column:
        step = call_function("shiftleft", lit(1), exponent)
        is_match = slice_fn(pair["a"], matched, step) == slice_fn(
            pair["b"], matched, step
        )
        return when(
            (matched + step <= max_length) & is_match, matched + step
        ).otherwise(matched)

    exponents = sequence(ceil(log2(max_length + 1)).cast("int"), lit(0))
    return aggregate(exponents, lit(0), extend_match)


def _min_length(pair: Column) -> Column:
    return least(_utf32_length(pair["a"]), _utf32_length(pair["b"]))


def _encode_utf32(text: Column) -> Column:
    return encode(text, "UTF-32")


def _utf32_length(wide: Column) -> Column:
    return shiftright(F.length(wide), 2)


def _utf32_substring(wide: Column, start: Column, size: Column | int) -> Column:
    return substring(wide, start * _BYTES_PER_CHAR + 1, size * _BYTES_PER_CHAR)


def _pair_struct(a: Column, b: Column) -> Column:
    return struct(a.alias("a"), b.alias("b"))


def _dp_column_state(
    vertical_pos: Column, vertical_neg: Column, distance: Column
) -> Column:
    return struct(
        vertical_pos.alias("rises"),
        vertical_neg.alias("falls"),
        distance.alias("distance"),
    )


def _bitwise_or_all(*masks: Column) -> Column:
    return functools.reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
