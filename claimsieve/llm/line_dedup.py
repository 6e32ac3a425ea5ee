"""Corpus-wide exact and fuzzy line deduplication, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from claimsieve.llm.corpus import (
    DOC_KEY_COLUMNS,
    document_key,
    let,
    project,
    restore_columns,
    with_temp_columns,
    materialize_and_clean_up,
)
from claimsieve.llm.edit_distance import MAX_SUPPORTED_EDITS
from claimsieve.llm.edit_join import (
    join_similar_lines,
    find_shared_keys,
    with_segment_keys,
)
from claimsieve.operators.lookup import attach, matching
from claimsieve.sources.workspace import materialize

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "position"]

# Lines are treated as identical when this many leading bytes of their SHA-256 digests match.
_DIGEST_BYTES = 16


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, chars_per_edit: int = 6
) -> DataFrame:
    """Remove lines from `text` that are exact or near duplicates of an earlier line in the corpus.

    Two lines match if they differ by at most one edit per `chars_per_edit` characters of the longer
    line, and by at most `max_edits` in total. Lines are split on line feeds and ordered by `doc_id`
    (nulls last), then by position in the text. An earlier line counts as a match even if it is
    itself removed. Blank lines are always kept.

    Every row is kept, with `exact_lines_removed` and `near_lines_removed` appended. Null text stays
    null, and a text with all its lines removed becomes empty. Lines are compared in full, whatever
    their length. Rows with the same id and text are treated as one document and get the same
    result. All input columns are preserved, except that the two counts overwrite any with the same
    name. Empty input returns no rows.
    """

    def find_duplicate_positions() -> DataFrame:
        keyed_lines = _keyed_lines(docs, max_edits, chars_per_edit)
        candidates = _candidate_lines(docs, keyed_lines, max_edits)
        near_dups = join_similar_lines(
            candidates, max_edits, chars_per_edit, "left_semi"
        )
        near_dups = near_dups.select("place.*", lit(False).alias("is_repeat"))
        all_dups = (
            keyed_lines.filter("is_repeat")
            .select(*near_dups.columns)
            .unionByName(near_dups)
        )
        return all_dups.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_set(when(col("is_repeat"), col("position"))).alias("exact"),
            collect_set(when(~col("is_repeat"), col("position"))).alias("near"),
        )

    rows = attach(
        with_temp_columns(docs, **document_key()),
        materialize_and_clean_up(docs.sparkSession, find_duplicate_positions),
        *DOC_KEY_COLUMNS,
    )
    text = rows[[name.lower() for name in docs.columns].index("text")]
    deduplicated_text = _drop_lines(text, concat("exact", "near"))
    return restore_columns(
        rows,
        docs,
        text=when(isnull("exact"), text).otherwise(deduplicated_text),
        exact_lines_removed=coalesce(array_size("exact"), lit(0)).cast("long"),
        near_lines_removed=coalesce(array_size("near"), lit(0)).cast("long"),
    )


def similar_line_pairs(
    docs: DataFrame, max_edits: int = 2, chars_per_edit: int = 6
) -> DataFrame:
    """Return the near-duplicate (`earlier_line`, `line`) pairs matched by `remove_repeated_lines`.

    Each distinct pair is returned once, however often it occurs. Intended for auditing removals;
    a cluster of mutually similar lines produces far more pairs than lines.
    """

    def find_pairs() -> DataFrame:
        candidates = _candidate_lines(
            docs, _keyed_lines(docs, max_edits, chars_per_edit), max_edits
        )
        matches = join_similar_lines(candidates, max_edits, chars_per_edit, "inner")
        return matches.select("earlier_line", "line").distinct()

    return materialize_and_clean_up(docs.sparkSession, find_pairs)


def _lines(docs: DataFrame) -> DataFrame:
    split_docs = project(docs, **document_key(), lines=split("text", "\n"))
    lines = split_docs.select(
        *DOC_KEY_COLUMNS, posexplode_outer("lines").alias("position", "line")
    )
    return lines.filter(btrim("line", lit(" \t\r\v\f")) != "")


def _keyed_lines(docs: DataFrame, max_edits: int, chars_per_edit: int) -> DataFrame:
    """Materialize line positions, with `is_repeat` set for exact duplicates and `keys` for others."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS or chars_per_edit < 1:
        raise ValueError(
            f"max_edits must be from 0 to {MAX_SUPPORTED_EDITS}, and chars_per_edit positive"
        )

    def flag_exact_duplicates() -> DataFrame:
        digest = substring(unhex(sha2("line", 256)), 1, _DIGEST_BYTES).alias("digest")
        lines = with_segment_keys(_lines(docs), max_edits, chars_per_edit)
        lines = materialize(lines.select(*_POSITION_COLUMNS, "keys", digest))
        duplicate_digests = materialize(
            lines.groupBy("digest")
            .agg(
                F.min(struct(*_POSITION_COLUMNS)).alias("first"),
                count("*").alias("copies"),
            )
            .filter(col("copies") > 1)
            .drop("copies")
        )
        is_repeat = coalesce(struct(*_POSITION_COLUMNS) > col("first"), lit(False))
        return attach(lines, duplicate_digests, "digest").select(
            *_POSITION_COLUMNS,
            is_repeat.alias("is_repeat"),
            when(~is_repeat, col("keys")).alias("keys"),
        )

    return materialize_and_clean_up(docs.sparkSession, flag_exact_duplicates)


def _candidate_lines(
    docs: DataFrame, keyed_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return `place`, `line` and `meetings` for the distinct lines that share a segment key."""
    candidates = matching(
        _lines(docs),
        find_shared_keys(keyed_lines, _POSITION_COLUMNS, max_edits),
        *_POSITION_COLUMNS,
    )
    return candidates.select(
        struct(*_POSITION_COLUMNS).alias("place"), "line", "meetings"
    ).distinct()


def _drop_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
