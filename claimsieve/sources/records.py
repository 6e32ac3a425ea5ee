"""Parallel record boundary detection for CSV files with multiline fields and truncated records.

A task that starts in the middle of a file cannot know whether it is inside quotes, so tasks read
plain lines and evaluate each for both cases. Only a line with an odd number of quotes can start or
end a multiline record. A prefix sum over a file's splits numbers those lines, and with them the
segments from each one to the next (the `stretch` column).

A segment is valid if, parsed as one record, it is correctly quoted and has as many fields as the
header. In a well-formed file every second segment is a record. A record truncated inside quotes
would flip that parity for the rest of the file, so the count resets at each invalid segment. It
runs backwards, since a truncated record looks like the start of a record rather than the end. All
other lines are single-line records, so a malformed record does not affect any other.

Two errors can combine into valid CSV: an unclosed quote in one record and a stray quote at the end
of the same field in a later record turn everything between them into one value. Such a value is
recognizable by embedded lines with as many fields as the header. These lines are counted, and they
invalidate their segment if the caller knows that no quoted field contains whole records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    inline,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    unhex,
    when,
)

from claimsieve.operators.lookup import attach, attach_rare, matching
from claimsieve.operators.numbering import block_row_offset
from claimsieve.sources.fields import split_fields, count_strict_separators
from claimsieve.sources.inbox import original_file_name, open_files
from claimsieve.sources.workspace import materialize

_SPLIT_KEYS = ("path", "split_start")
_LINE_KEYS = ("file", "line_no")

# Limits each window partition to 2 ** _PAGE_BITS segments of a file.
_PAGE_BITS = 16


class CsvFiles:
    """A UTF-8 CSV file or folder of files, read once and materialized as lines.

    Line endings can be any mix of LF, CRLF and CR. Files are split between tasks at line feeds, so
    a file that has none, or is gzip-compressed, is read by a single task.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._lines = materialize(_with_separator_counts(_read_lines(spark, path)))
        self._splits = materialize(_scan_splits(self._lines))

    def headers(self) -> DataFrame:
        """Return the `header` (first non-blank line) and an example `file_name` per `layout`."""
        layouts = self._splits.filter(isnotnull("header")).groupBy("layout", "header")
        return layouts.agg(F.min("file_name").alias("file_name"))

    def records(self, max_lines: int, allow_embedded: bool = True) -> DataFrame:
        """Return each `record`, minus its line ending, with `file_name`, `line_no` and `layout`.

        Headers are included and blank lines are skipped. A quote that stays open for more than
        `max_lines` lines is treated as unclosed, so no record can grow to the size of its file.

        `enclosed` counts a record's inner lines that could be records themselves. If
        `allow_embedded` is false, they are treated as records and the preceding quote as unclosed.
        """
        spans = self._spans(max_lines, allow_embedded)
        lines = self._numbered(
            self._lines, self._splits, "file_name", "layout", "separators"
        )
        if spans is None:
            return _single_line_records(lines)
        span_lines = spans.withColumn("line_no", explode(sequence("first", "last")))
        lines = attach_rare(lines, (materialize(span_lines), _LINE_KEYS))
        inner_ending = when(col("line_no") < col("last"), col("ending"))
        fragment = struct("line_no", concat_ws("", "text", inner_ending).alias("text"))
        record = array_join(sort_array(collect_list(fragment))["text"], "")
        is_inner = col("line_no").between(col("first") + 1, col("last") - 1)
        multiline = (
            lines.filter(isnotnull("first"))
            .groupBy("file", "file_name", "first", "layout")
            .agg(record, count_if(is_inner & _has_all_fields()))
        )
        return _single_line_records(lines.filter(isnull("first"))).union(
            multiline.drop("file")
        )

    def _spans(self, max_lines: int, allow_embedded: bool) -> DataFrame | None:
        """Return each multiline record's `first` and `last` line, or None if none can exist."""
        splits = self._splits.filter("file_has_odd")
        if splits.isEmpty():
            return None
        relevant_lines = self._lines.filter(
            col("is_odd") | ~col("if_continuing").eqNullSafe(0)
        )
        numbered_lines = self._numbered(
            relevant_lines, splits, "odd_before", "separators"
        )
        segments = materialize(_build_segments(numbered_lines, max_lines))
        return _select_alternate_segments(
            segments if allow_embedded else self._distrust_enclosing(segments)
        )

    def _distrust_enclosing(self, segments: DataFrame) -> DataFrame:
        """Invalidate segments with an inner line that has as many fields as the header."""
        inner_start = col("first") + 1
        inner_end = col("last") - 1
        inner_lines = segments.filter(
            col("is_sound") & (inner_start <= inner_end)
        ).select(
            "file",
            "stretch",
            explode(sequence(inner_start, inner_end)).alias("line_no"),
        )
        complete_lines = self._numbered(self._lines, self._splits, "separators").filter(
            _has_all_fields()
        )
        embedded_records = matching(
            complete_lines, materialize(inner_lines), *_LINE_KEYS
        )
        embedded_counts = materialize(
            embedded_records.groupBy("file", "stretch").count()
        )
        is_valid = col("is_sound") & isnull("count")
        return attach(segments, embedded_counts, "file", "stretch").withColumn(
            "is_sound", is_valid
        )

    @staticmethod
    def _numbered(lines: DataFrame, splits: DataFrame, *columns: str) -> DataFrame:
        joined = matching(
            lines, splits.select(*_SPLIT_KEYS, "file", "shift", *columns), *_SPLIT_KEYS
        )
        return joined.withColumn("line_no", col("serial") + col("shift"))


def _is_blank() -> Column:
    return (col("text") < "!") & (btrim("text", lit(" \t")) == "")


def _has_all_fields() -> Column:
    return size(split_fields(col("text"))) == col("separators") + 1


def _single_line_records(lines: DataFrame) -> DataFrame:
    record = col("text").alias("record")
    enclosed = lit(0).cast("long").alias("enclosed")
    return lines.filter(~_is_blank()).select(
        "file_name", "line_no", "layout", record, enclosed
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's `text` and `ending`, with a `serial` that is consecutive per split."""
    reader, paths = open_files(spark, path)
    terminated = concat("value", lit("\n"))
    line = col("line")
    has_bare_cr = instr("value", "\r").between(1, length("value") - 1)
    lines = when(has_bare_cr, split(terminated, r"(?<=\r)(?!\n)")).otherwise(
        array(terminated)
    )
    ending = (
        when(line.endswith("\r\n"), "\r\n")
        .when(line.endswith("\r"), "\r")
        .otherwise("\n")
    )
    return (
        reader.text(paths, lineSep="\n")
        .select("_metadata.file_path", "_metadata.file_block_start", explode(lines))
        .toDF(*_SPLIT_KEYS, "line")
        .select(
            *_SPLIT_KEYS,
            monotonically_increasing_id().alias("serial"),
            substring_index(substring_index(line, "\n", 1), "\r", 1).alias("text"),
            ending.alias("ending"),
        )
    )


def _with_separator_counts(lines: DataFrame) -> DataFrame:
    """Add each line's separator count for the cases that it opens or continues a multiline record.

    The line is padded with the quotes that adjacent lines would supply. A null `if_opening` or
    `if_continuing` means that the line is not valid in that position.
    """
    text, quote = col("text"), lit('"')
    has_odd_quotes = (octet_length(text) - octet_length(replace(text, quote))) % 2 == 1
    padded = concat_ws("", quote, text, when(~col("is_odd"), quote))
    return lines.withColumn("is_odd", has_odd_quotes).withColumns(
        {
            "if_opening": when(
                col("is_odd"), count_strict_separators(concat(text, quote))
            ),
            "if_continuing": when(
                text.contains('"'), count_strict_separators(padded)
            ).otherwise(0),
        }
    )


def _scan_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's offsets and file metadata. The windows process one row per split."""
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        F.min("serial").alias("serial"),
        count("*").alias("lines"),
        count_if("is_odd").alias("odd"),
        min_by("text", when(~_is_blank(), col("serial"))).alias("text"),
        # Including `collect_set` makes Spark use a hash aggregate instead of sorting the lines.
        array_contains(collect_set("is_odd"), True).alias("has_odd"),
    )
    file_window = Window.partitionBy("path")
    header = min_by("text", when(isnotnull("text"), col("split_start"))).over(
        file_window
    )
    return splits.withColumn("header", header).select(
        *_SPLIT_KEYS,
        F.min("serial").over(file_window).alias("file"),
        original_file_name(col("path")).alias("file_name"),
        (block_row_offset("lines", "split_start", ["path"]) + 1 - col("serial")).alias(
            "shift"
        ),
        block_row_offset("odd", "split_start", ["path"]).alias("odd_before"),
        F.max("has_odd").over(file_window).alias("file_has_odd"),
        "header",
        unhex(md5("header")).alias("layout"),
        (size(split_fields(col("header"))) - 1).alias("separators"),
    )


def _build_segments(lines: DataFrame, max_lines: int) -> DataFrame:
    """Return each segment's line range and validity, numbered by its opening odd-quote line."""
    split_window = Window.partitionBy("file", "split_start").orderBy("line_no")
    running_odd_count = count_if("is_odd").over(
        split_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def make_part(offset: int, count_column: str) -> Column:
        segment_id = col("number") - offset
        return struct(segment_id.alias("stretch"), col(count_column).alias("own"))

    boundary_parts = array(make_part(1, "if_continuing"), make_part(0, "if_opening"))
    parts = when(col("is_odd"), boundary_parts).otherwise(
        array(make_part(0, "if_continuing"))
    )
    first, last = F.min("line_no"), F.max("line_no")
    is_valid = (
        (count_if("is_odd") == 2)
        & (count("own") == count("*"))
        & (F.sum("own") == F.max("separators"))
        & (last - first < max_lines)
    )
    return (
        lines.withColumn("number", col("odd_before") + running_odd_count)
        .select(*_LINE_KEYS, "is_odd", "separators", inline(parts))
        .groupBy("file", "stretch")
        .agg(first.alias("first"), last.alias("last"), is_valid.alias("is_sound"))
    )


def _select_alternate_segments(segments: DataFrame) -> DataFrame:
    """Select segments an odd distance before the next invalid one. A file's last is invalid."""
    paged = segments.withColumn("page", shiftright("stretch", _PAGE_BITS))
    first_invalid = F.min(when(~col("is_sound"), col("stretch")))
    file_window = Window.partitionBy("file").orderBy(desc("page"))
    invalid_after_page = F.min("unsound").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pages = paged.groupBy("file", "page").agg(first_invalid.alias("unsound"))
    pages = materialize(
        pages.select("file", "page", invalid_after_page.alias("beyond"))
    )
    page_window = Window.partitionBy("file", "page").orderBy(desc("stretch"))
    return (
        attach(paged, pages, "file", "page")
        .withColumn(
            "distance",
            coalesce(first_invalid.over(page_window), "beyond") - col("stretch"),
        )
        .filter(col("distance") % 2 == 1)
        .select("file", "first", "last")
    )
