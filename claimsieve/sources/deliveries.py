"""Reader for fixed-schema claim files: one record per line, with the claims table's columns.

Lines are read as text and parsed independently, so an unmatched quote affects only its own line,
files of any size can be split across tasks, and every rejected line gets a reason.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, left, length, size, when

from claimsieve.schema import CLAIM_COLUMNS, CLAIM_SCHEMA
from claimsieve.sources.fields import (
    TYPE_PATTERNS,
    with_pushdown_barrier,
    parse_fields,
    field_at,
    cast_field,
)
from claimsieve.sources.inbox import original_file_name, open_files

_HEADER_START = f"{CLAIM_COLUMNS[0]},"


def read_lines(
    spark: SparkSession, path: str, file_names: Collection[str] | None = None
) -> DataFrame:
    """Read a file, a folder or its `file_names` as `file_name`, `split_start` and `raw_line`."""
    reader, paths = open_files(spark, path, file_names)
    has_trailing_cr = col("value").endswith("\r")
    return reader.text(paths, lineSep="\n").select(
        original_file_name(col("_metadata.file_path")).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        left("value", length("value") - has_trailing_cr.cast("int")).alias("raw_line"),
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted lines of a folder's CSV files as `file_name` and typed claim columns."""
    return filter_accepted(parse_lines(read_lines(spark, folder))).select(
        "file_name", *CLAIM_COLUMNS
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed claim columns. Rejected lines keep their raw text and get a `reason`.

    `is_record` is false for empty lines and for headers anywhere in the file; these are neither
    accepted nor rejected. The reason is `field_count` or the first column that fails to parse.
    Empty fields become null, and every column except `claim_id` is nullable. Implausible values,
    such as a negative age, are left to the data quality report.
    """
    line = col("raw_line")
    input_columns = lines.columns
    raw_values = {
        name: field_at("_fields", index) for index, name in enumerate(CLAIM_COLUMNS)
    }
    reason = when(size("_fields") != len(CLAIM_COLUMNS), "field_count")
    reason = reason.when(isnull("claim_id"), "claim_id")
    for field in CLAIM_SCHEMA:
        if field.dataType in TYPE_PATTERNS:
            reason = reason.when(
                raw_values[field.name].isNotNull() & isnull(field.name), field.name
            )
    return (
        lines.withColumn("is_record", (line != "") & ~line.startswith(_HEADER_START))
        .withColumn("_fields", parse_fields(line))
        .withColumns({f.name: cast_field(raw_values[f.name], f) for f in CLAIM_SCHEMA})
        .withColumn("reason", with_pushdown_barrier(when(col("is_record"), reason)))
        .withColumn("raw_line", when(isnotnull("reason"), line))
        .select(*input_columns, "is_record", *CLAIM_COLUMNS, "reason")
    )


def is_accepted() -> Column:
    """Return whether a row from `parse_lines` is a record that matches the schema."""
    return col("is_record") & isnull("reason")


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the rows from `parse_lines` that match the schema."""
    return parsed.filter(is_accepted()).drop("raw_line", "is_record", "reason")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rows from `parse_lines` that violate the schema, with raw text and `reason`."""
    return parsed.filter(isnotnull("reason")).drop(
        "split_start", "is_record", *CLAIM_COLUMNS
    )
