"""Reader for general CSV claim files that maps columns using each file's header.

All commands that accept such files use this reader. Headers are turned into a small lookup table
of column positions, so files with any number of different layouts are read in a single scan.
"""

import dataclasses
import warnings
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    coalesce,
    col,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    nanvl,
    nullif,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField

from claimsieve.operators.lookup import matching
from claimsieve.rules.settings import COLUMNS
from claimsieve.schema import CLAIM_SCHEMA
from claimsieve.sources.fields import (
    parse_timestamp,
    ends_inside_quotes,
    parse_fields,
    split_fields,
    field_at,
    cast_field,
    unquoted,
)
from claimsieve.sources.records import CsvFiles
from claimsieve.sources.workspace import materialize, materialize_step

_REQUIRED_COLUMNS = dataclasses.astuple(COLUMNS)


def read_by_header(
    spark: SparkSession,
    path: str,
    *,
    visit_times: bool | None = None,
    date_formats: Sequence[str] = (),
    max_lines: int = 100_000,
    quoted_records: bool = True,
) -> DataFrame:
    """Materialize a CSV file or folder as `file_name`, `line_no`, `claim`, `reason` and `record`.

    `claim` is a struct of the typed claim columns, followed by any extra header columns as strings.
    Name matching ignores case and surrounding whitespace, and unnamed columns are named by
    position, as in `column_1`. Missing columns, empty fields and NaN become null. All other text is
    preserved exactly, including line breaks in records of up to `max_lines` lines.

    The visit column is a timestamp if any valid record has a time of day, and a date otherwise. Set
    `visit_times` to override this inference. Dates must be year-first or match one of the
    `date_formats`; see `parse_timestamp`.

    A malformed record keeps its raw text in `record` and has a `reason` of `unclosed_quote`,
    `field_count`, `claim_amount` or `visit_date`. Other records are unaffected. Invalid values in
    other columns become null, so a column that the rules do not use never excludes a claim.

    An unclosed quote followed by a later unmatched quote is valid CSV, so the records between them
    are parsed as part of one field. To detect this, `enclosed` counts a record's inner lines that
    have as many fields as the header, and a warning identifies the first affected record. If no
    field legitimately contains whole records, disable `quoted_records` to parse those lines as
    records. Other multiline values are preserved either way.

    Raises ValueError if a header lacks one of the five columns required by the rules, has duplicate
    columns or spans multiple lines. Empty files, blank lines and repeated headers are skipped.
    """

    def parse() -> DataFrame:
        files = CsvFiles(spark, path)
        layouts, fields = _resolve_header_layouts(files.headers())
        records = matching(files.records(max_lines, quoted_records), layouts, "layout")
        return _parse_claims(
            records.filter(col("record") != col("header")), fields, date_formats
        )

    records = materialize_step(spark, parse)
    _warn_on_quoted_records(records)
    if visit_times is None:
        visit_times = not records.filter(col("has_time") & isnull("reason")).isEmpty()
    visit = col("claim")[COLUMNS.visit].cast("timestamp_ntz" if visit_times else "date")
    claim = col("claim").withField(COLUMNS.visit, visit)
    return records.withColumn("claim", claim).drop("has_time")


def select_valid_claims(records: DataFrame) -> DataFrame:
    """Return the valid claims from the output of `read_by_header`."""
    return records.filter(isnull("reason")).select("claim.*")


def select_malformed_records(records: DataFrame) -> DataFrame:
    """Return the malformed records from `read_by_header`, with their file, line and reason."""
    return records.filter(isnotnull("reason")).drop("claim", "enclosed")


def _warn_on_quoted_records(records: DataFrame) -> None:
    affected_records = records.filter(col("enclosed") > 0)
    line_count, first = affected_records.agg(
        F.sum("enclosed"), F.min(struct("file_name", "line_no"))
    ).first()
    if line_count:
        warnings.warn(
            f"{line_count} lines that could be records were read as quoted text, first in the record at "
            f"line {first.line_no} of {first.file_name}. If a quote was left open there, read the "
            "files with quoted_records=False or --no-quoted-records.",
            stacklevel=3,
        )


def _resolve_header_layouts(headers: DataFrame) -> tuple[DataFrame, list[StructField]]:
    """Return each layout's `width` and column indexes, and the fields of the merged schema.

    The indexes are in `places`, with -1 for columns missing from the layout.
    """

    def resolve_name(field: Column, index: Column) -> Column:
        header_name = nullif(btrim(unquoted(field), lit(" \t")), lit(""))
        return coalesce(header_name, format_string("column_%d", index + 1))

    parsed_headers = headers.select(
        "*",
        ends_inside_quotes(col("header")).alias("is_cut"),
        transform(split_fields(col("header")), resolve_name).alias("names"),
    ).withColumn("keys", transform("names", lambda name: lower(name)))
    fields = {field.name: field for field in CLAIM_SCHEMA}
    # Only the distinct headers are needed to build the schema, so only they are collected.
    for layout in sorted(parsed_headers.collect(), key=lambda layout: layout.file_name):
        _validate_header(layout)
        for key, header_name in zip(layout["keys"], layout.names):
            fields.setdefault(key, StructField(header_name, StringType()))
    indexes = array(*[array_position("keys", key).cast("int") - 1 for key in fields])
    layout_columns = size("keys").alias("width"), indexes.alias("places")
    return materialize(
        parsed_headers.select("layout", "header", *layout_columns)
    ), list(fields.values())


def _validate_header(layout: Row) -> None:
    file_name = layout.file_name
    counts = Counter(layout["keys"])
    if layout.is_cut:
        raise ValueError(
            f"the first line of {file_name} is no complete header: a quote is left open"
        )
    if missing := [name for name in _REQUIRED_COLUMNS if name not in counts]:
        raise ValueError(f"the header of {file_name} lacks {', '.join(missing)}")
    if duplicates := [name for name, count in counts.items() if count > 1]:
        raise ValueError(f"the header of {file_name} repeats {', '.join(duplicates)}")


def _parse_claims(
    records: DataFrame, fields: list[StructField], formats: Sequence[str]
) -> DataFrame:
    record = col("record")
    indexes = {field.name: index for index, field in enumerate(fields)}
    raw_values = {
        f"text_{i}": field_at("fields", get("places", i)) for i in indexes.values()
    }
    typed_values = {
        f"value_{i}": _value(f"text_{i}", field, formats)
        for i, field in enumerate(fields)
    }
    reason = when(ends_inside_quotes(record), "unclosed_quote")
    reason = reason.when(size("fields") != col("width"), "field_count")
    for name in (COLUMNS.amount, COLUMNS.visit):
        is_malformed = isnotnull(f"text_{indexes[name]}") & isnull(
            f"value_{indexes[name]}"
        )
        reason = reason.when(is_malformed, name)
    claim = {name: col(f"value_{index}") for name, index in indexes.items()}
    claim[COLUMNS.amount] = nanvl(claim[COLUMNS.amount], lit(None))
    visit = claim[COLUMNS.visit]
    raw_visit = col(f"text_{indexes[COLUMNS.visit]}")
    return (
        records.withColumn("fields", parse_fields(record))
        .withColumns(raw_values)
        .withColumns(typed_values)
        .withColumn("reason", reason)
        .select(
            "file_name",
            "line_no",
            struct(*[value.alias(name) for name, value in claim.items()]).alias(
                "claim"
            ),
            "reason",
            when(isnotnull("reason"), record).alias("record"),
            "enclosed",
            (raw_visit.contains(":") | (visit != visit.cast("date"))).alias("has_time"),
        )
    )


def _value(column_name: str, field: StructField, formats: Sequence[str]) -> Column:
    if field.dataType != DateType():
        return cast_field(col(column_name), field)
    timestamp = parse_timestamp(col(column_name), formats)
    return timestamp if field.name == COLUMNS.visit else timestamp.cast("date")
