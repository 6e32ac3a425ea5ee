"""Exact edit-distance self-join of lines using segment partitioning, without UDFs.

When a line is split into `k + 1` segments, any `k` edits leave at least one segment unchanged. More
precisely, some unchanged segment `i` has at most `i` edits before it and `k - i` after it (Li, Deng,
Wang and Feng, 2011). Each line is therefore indexed by its segments and probes the index with the
few substrings that could be such a segment in a line of similar length. Lines that share a join key
form candidate pairs, which are then verified.

Segment widths are rounded down and offsets are measured from the nearer end of the line, so
similar lengths share an index and most lines need to probe only one.

Lines generated from one template all share the key of its fixed part, which creates a hot key. Its
bucket is partitioned again on the text that remains after removing the shared parts. If only a few
characters remain, as with a serial number, their segments would also be hot keys, so those lines
are keyed by their deletion variants instead (Bocek, Hunt and Stiller, 2007). A bucket that stays
large because its lines really are similar is verified in blocks across many tasks.
"""

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_remove,
    call_function,
    ceil,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    overlay,
    pmod,
    posexplode,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from claimsieve.llm.corpus import integer_divide
from claimsieve.llm.edit_distance import (
    banded_edit_distance,
    bigram_parity,
    common_prefix_length,
    passes_parity_filter,
)
from claimsieve.operators.lookup import matching
from claimsieve.operators.salting import shuffle_partitions
from claimsieve.sources.workspace import materialize

# Segment widths are rounded down to this many significant bits.
_WIDTH_BITS = 3

# Above this bucket size, it is worth running the cheap parity filter before verification.
_FILTER_BUCKET_SIZE = 32

# Approximate cost of shuffling a line to one more key, in parity filter evaluations.
_ENTRY_COST = 1024

# A bucket is split even if its cost grows by up to this factor, as splitting shortens its lines.
_MAX_COST_RATIO = 1.1

# A line's remaining text counts as short if it has at most this many deletion variants.
_MAX_VARIANTS = 128

# Buckets are split into blocks of about this many lines, so block pairs can run in separate tasks.
_BLOCK_LINES = 256


def with_segment_keys(
    lines: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Add `keys`: hashes of the `max_edits + 1` segments of `line`, then its other probe keys.

    `keys` is null if even a line one character longer would be too short to allow an edit.
    """
    can_match = col("chars") + 1 >= chars_per_edit
    keys = when(can_match, _probes("line", max_edits, lambda key, *_: key))
    return _with_segment_widths(lines, "line", max_edits).select(
        *lines.columns, keys.alias("keys")
    )


def find_shared_keys(
    keyed_lines: DataFrame, id_columns: list[str], max_edits: int
) -> DataFrame:
    """Materialize the `id_columns` and shared keys (`meetings`) of lines that share a join key.

    `keyed_lines` is a materialized table with the `keys` of each line. No text is shuffled here.
    Most lines share no key, so only the remainder need to be fetched for `join_similar_lines`.
    """
    entries = keyed_lines.select(*id_columns, posexplode("keys").alias("number", "key"))
    entries = entries.select(
        *id_columns, "key", (col("number") <= max_edits).alias("is_indexed")
    )
    bucket_sizes = materialize(_bucket_stats(entries, "key").drop("cost"))
    shared_keys = sort_array(collect_set(struct("key", "is_indexed", "crowd"))).alias(
        "meetings"
    )
    return materialize(
        matching(entries, bucket_sizes, "key").groupBy(*id_columns).agg(shared_keys)
    )


def join_similar_lines(
    lines: DataFrame, max_edits: int, chars_per_edit: int, how: str
) -> DataFrame:
    """Join each `line` to the lines with an earlier `place` within the allowed edit distance.

    A pair is allowed one edit per `chars_per_edit` characters of its longer line, up to `max_edits`.
    `lines` must include the `meetings` column from `find_shared_keys`. With `how="left_semi"`, the
    search stops at a line's first match and produces no pairs; with `"inner"`, the match is returned
    as `earlier_line`. A result may be repeated for every key and block in which it is found.
    """
    parity = when(
        array_max("meetings.crowd") > _FILTER_BUCKET_SIZE, bigram_parity(col("line"))
    )
    with_parity = materialize(lines.withColumn("parity", parity))
    entries = split_hot_keys(
        with_parity.select("place", "line", "parity", inline("meetings")), max_edits
    )

    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # At this limit, a single key already produces several block pairs per task.
    max_blocks = math.ceil(2 * math.sqrt(num_partitions))
    num_blocks = least(ceil(col("crowd") / _BLOCK_LINES), lit(max_blocks))
    block_id = pmod(xxhash64("place"), num_blocks)
    all_block_ids = explode(sequence(lit(0).cast("long"), num_blocks - 1))
    base_columns = ["place", "line", "parity", F.length("line").alias("chars"), "key"]
    probes = entries.select(
        *base_columns, block_id.alias("row"), all_block_ids.alias("column")
    )
    index = entries.filter("is_indexed").select(*base_columns, all_block_ids, block_id)
    index = index.toDF(*[f"earlier_{name}" for name in probes.columns])

    distance = banded_edit_distance(col("line"), col("earlier_line"), max_edits)
    max_length = greatest("chars", "earlier_chars")
    allowed_edits = least(integer_divide(max_length, chars_per_edit), lit(max_edits))
    is_candidate = (
        (F.abs(col("chars") - col("earlier_chars")) <= allowed_edits)
        & passes_parity_filter(col("parity"), col("earlier_parity"), allowed_edits)
        & (col("earlier_place") < col("place"))
    )
    same_tile = [
        col(name) == col(f"earlier_{name}") for name in ("key", "row", "column")
    ]
    # Use a sort-merge join: a broadcast would verify a hot key in the few tasks that read its lines.
    return probes.join(
        index.hint("merge"),
        [*same_tile, when(is_candidate, distance <= allowed_edits)],
        how,
    )


def split_hot_keys(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split hot keys into finer keys so that every similar pair still shares a key.

    Each entry has a `line`, its `key`, an `is_indexed` flag and the key's bucket size (`crowd`).
    Two lines that match through a common substring stay within the edit distance when it is removed
    from both, and the same holds for a common prefix or suffix. The remaining text (`rest`) can
    therefore be partitioned like a full line.
    """
    is_hot = col("crowd") > 2 * _ENTRY_COST
    finalized = entries.filter(~is_hot)
    hot_entries = entries.filter(is_hot)
    if hot_entries.isEmpty():
        return entries
    hot_entries = _explode_probes(
        hot_entries.withColumn("rest", col("line")), max_edits
    )
    hot_entries = materialize(
        hot_entries.filter(col("probe") == col("key")).drop("probe")
    )
    short_entries = hot_entries.limit(0)
    max_short_length = _max_variant_text_length(max_edits)
    while not hot_entries.isEmpty():
        stripped = materialize(_strip_common_affixes(hot_entries))
        # The two length ranges overlap so that every similar pair falls entirely within one.
        short_entries = short_entries.unionByName(
            stripped.filter(F.length("rest") <= max_short_length)
        )
        long_entries = stripped.filter(F.length("rest") > max_short_length - max_edits)
        unchanged, refined = _refine_keys(long_entries, max_edits)
        finalized = finalized.unionByName(
            unchanged.unionByName(refined.filter(~is_hot)).drop("rest")
        )
        hot_entries = refined.filter(is_hot)
    return (
        finalized
        if short_entries.isEmpty()
        else finalized.unionByName(_explode_deletion_variants(short_entries, max_edits))
    )


def _strip_common_affixes(hot_entries: DataFrame) -> DataFrame:
    """Strip from `rest` the prefix and suffix common to all entries with the same key."""
    rest = col("rest")
    reversed_rest = reverse("rest")
    affix_lengths = materialize(
        hot_entries.groupBy("key")
        .agg(
            common_prefix_length(F.min(rest), F.max(rest)).alias("head"),
            common_prefix_length(F.min(reversed_rest), F.max(reversed_rest)).alias(
                "tail"
            ),
            F.min(F.length(rest)).alias("shortest"),
        )
        .withColumn("tail", least("tail", col("shortest") - col("head")))
    )
    stripped = substring(
        rest, col("head") + 1, F.length(rest) - col("head") - col("tail")
    )
    return (
        matching(hot_entries, affix_lengths, "key")
        .withColumn("rest", stripped)
        .select(*hot_entries.columns)
    )


def _refine_keys(hot_entries: DataFrame, max_edits: int) -> tuple[DataFrame, DataFrame]:
    """Return unchanged entries for keys too costly to split, and re-keyed entries for the others."""
    probes = _explode_probes(hot_entries, max_edits)
    probe_stats = materialize(_bucket_stats(probes, "key", "probe"))
    unsplit_keys = materialize(
        probe_stats.groupBy("key")
        .agg(F.sum("cost").alias("cost"))
        .join(hot_entries.groupBy("key").agg(_bucket_cost().alias("cost_now")), "key")
        .filter(col("cost") > _MAX_COST_RATIO * col("cost_now"))
        .select("key")
    )
    refined = matching(
        probes,
        materialize(probe_stats.join(unsplit_keys, "key", "left_anti")),
        "key",
        "probe",
    )
    refined = refined.withColumn("key", xxhash64("key", "probe")).select(
        *hot_entries.columns
    )
    return matching(hot_entries, unsplit_keys, "key"), materialize(refined)


def _max_variant_text_length(max_edits: int) -> int:
    def within_variant_limit(length: int) -> bool:
        return (
            sum(math.comb(length, deletions) for deletions in range(max_edits + 1))
            <= _MAX_VARIANTS
        )

    return max(itertools.takewhile(within_variant_limit, range(_MAX_VARIANTS)))


def _explode_deletion_variants(short_entries: DataFrame, max_edits: int) -> DataFrame:
    """Re-key entries by every variant of `rest` with up to `max_edits` characters deleted.

    Two similar `rest` values always share a variant. Lines with the same key have had the same
    characters removed, so a hash of those characters replaces the key. This deduplicates lines
    that reached the same `rest` through several keys.
    """

    def sum_char_hashes(text: str) -> Column:
        chars = array_remove(split(text, ""), "")
        return aggregate(
            chars, lit(0).cast("long"), lambda acc, char: acc + F.hash(char)
        )

    group_columns = [
        name for name in short_entries.columns if name not in ("is_indexed", "crowd")
    ]
    variants = materialize(
        short_entries.withColumn(
            "key", sum_char_hashes("line") - sum_char_hashes("rest")
        )
        .repartition(shuffle_partitions(short_entries), "key", "rest")
        .groupBy(*group_columns)
        .agg(F.max("is_indexed").alias("is_indexed"), lit(1).alias("earliest"))
    )
    rest, position = col("rest"), col("at")
    # Delete from left to right. Each step removes the first of a run of equal characters, or nothing.
    is_new_variant = (position == col("earliest")) | (
        substring(rest, position, 1) != substring(rest, position - 1, 1)
    )
    for _ in range(max_edits):
        variants = variants.withColumn(
            "at", explode(sequence("earliest", F.length(rest) + 1))
        )
        updates = {"rest": overlay(rest, lit(""), position, 1), "earliest": position}
        variants = variants.filter(is_new_variant).withColumns(updates)
    entries = variants.withColumn("key", xxhash64("key", rest)).drop(
        "rest", "at", "earliest"
    )
    return matching(
        entries, materialize(_bucket_stats(entries, "key").drop("cost")), "key"
    )


def _bucket_stats(entries: DataFrame, *key: str) -> DataFrame:
    """Return the size (`crowd`) and `cost` of buckets with multiple entries, at least one indexed."""
    aggregates = (
        count("*").alias("crowd"),
        _bucket_cost().alias("cost"),
        F.max("is_indexed").alias("any"),
    )
    return (
        entries.groupBy(*key)
        .agg(*aggregates)
        .filter((col("crowd") > 1) & col("any"))
        .drop("any")
    )


def _bucket_cost() -> Column:
    return count("*") * (count_if("is_indexed") + float(_ENTRY_COST))


def _explode_probes(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode entries to one row per `probe` of `rest`, removing that substring from `rest`."""

    def build_probe(key: Column, start: Column, width: Column) -> Column:
        return struct(key.alias("key"), start.alias("start"), width.alias("width"))

    probes = posexplode(_probes("rest", max_edits, build_probe)).alias(
        "number", "found"
    )
    updates = {
        "rest": overlay("rest", lit(""), col("found.start") + 1, col("found.width")),
        "is_indexed": col("is_indexed") & (col("number") <= max_edits),
    }
    exploded = _with_segment_widths(entries, "rest", max_edits).select(
        *entries.columns, probes
    )
    return exploded.withColumns(updates).select(
        *entries.columns, col("found.key").alias("probe")
    )


def _with_segment_widths(rows: DataFrame, text: str, max_edits: int) -> DataFrame:
    """Add the text length (`chars`) and segment widths for that length and +/- `max_edits`."""

    def segment_width(length: Column) -> Column:
        base_width = integer_divide(greatest(length, lit(0)), max_edits + 1).cast("int")
        dropped_bits = greatest(F.length(F.bin(base_width)) - _WIDTH_BITS, lit(0))
        return base_width.bitwiseAND(call_function("shiftleft", lit(-1), dropped_bits))

    length_offsets = {"own": 0, "shorter": -max_edits, "longer": max_edits}
    widths = {
        name: segment_width(col("chars") + offset)
        for name, offset in length_offsets.items()
    }
    return rows.withColumn("chars", F.length(text)).withColumns(widths)


def _probes(text: str, max_edits: int, build_probe: Callable[..., Column]) -> Column:
    """Return an array of `build_probe(key, start, width)` for each candidate segment.

    Requires the columns added by `_with_segment_widths`.
    """

    def probes_for_width(width: Column) -> Column:
        unshifted, shifted = [], []
        for segment in range(max_edits + 1):
            before, after = segment, max_edits - segment
            start = (
                width * before
                if before <= after
                else col("chars") - width * (after + 1)
            )
            for shift in range(-min(before, after), min(before, after) + 1):
                key = xxhash64(
                    width, lit(segment), substring(text, start + shift + 1, width)
                )
                (shifted if shift else unshifted).append(
                    build_probe(key, start + shift, width)
                )
        return array(*unshifted, *shifted)

    neighbour_probes = [
        when(col(name) != col("own"), probes_for_width(col(name))).otherwise(array())
        for name in ("shorter", "longer")
    ]
    return concat(probes_for_width(col("own")), *neighbour_probes)
