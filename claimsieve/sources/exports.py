"""CSV exports that round-trip arbitrary text exactly."""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, regexp_replace, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from claimsieve.schema import CLAIM_SCHEMA
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.headers import (
    select_malformed_records,
    read_by_header,
    select_valid_claims,
)

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quotes inside a field are doubled. Without the second option, the reader drops NUL characters.
_QUOTE_ESCAPES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_STRICT_READ_OPTIONS = {**_QUOTE_ESCAPES, "mode": "FAILFAST", "enforceSchema": "false"}

# Multiline CSV files cannot be split across tasks, so limit the size of each file.
_ROWS_PER_FILE = 2_000_000


def export_claims(claims: DataFrame, folder: str) -> None:
    """Export the claims as CSV files, replacing the folder's previous export."""
    exports = CommitFolder(claims.sparkSession, folder)
    exports.replace(lambda path: write_csv(claims, f"{path}/claims"), keep=0)


def resolve_export_path(spark: SparkSession, path: str) -> str:
    """Return the CSV path of a folder's latest export, or `path` itself if it has no exports."""
    exports = CommitFolder(spark, path).commits()
    return f"{exports[-1].path}/claims" if exports else path


def read_claims_csv(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    date_formats: Sequence[str] = (),
    quoted_records: bool = True,
) -> DataFrame:
    """Read claims from a folder's latest export, or from any CSV file or folder.

    Files that are not exports are parsed with `read_by_header`. Malformed record counts are
    reported in a warning, or in a ValueError if `strict` is set. Use `screen_claim_files` to
    quarantine those records for repair.
    """
    if (export_path := resolve_export_path(spark, path)) != path:
        return read_csv(spark, export_path, CLAIM_SCHEMA)
    records = read_by_header(
        spark, path, date_formats=date_formats, quoted_records=quoted_records
    )
    if reason_counts := dict(
        select_malformed_records(records).groupBy("reason").count().collect()
    ):
        message = f"{sum(reason_counts.values())} records in {path} cannot be read: {reason_counts}"
        if strict:
            raise ValueError(message)
        warnings.warn(message, stacklevel=2)
    return select_valid_claims(records)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write CSV with headers to a new path. Nulls, empty strings and NaN become empty fields."""
    columns = [
        col(f.name) if f.name == partition_by else format_for_export(f)
        for f in df.schema
    ]
    writer = df.select(*columns).write.options(
        **_CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.save(path, format="csv", partitionBy=partition_by)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`, failing on a header mismatch or a malformed record."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT | _STRICT_READ_OPTIONS, multiLine=True)
        .csv(path)
    )


def format_for_export(field: StructField) -> Column:
    """Format a column for export: null for empty strings and NaN, large doubles as decimals."""
    value = col(field.name)
    if field.dataType == StringType():
        value = when(value != "", value)
    elif field.dataType == DoubleType():
        value = _format_plain_decimal(value)
    return value.alias(field.name)


def _format_plain_decimal(number: Column) -> Column:
    """Format a double without the scientific notation that Java uses from 1e7 upward."""
    plain_decimal = regexp_replace(
        number.cast("decimal(38, 10)").cast("string"), r"0{1,9}\z", ""
    )
    is_large = F.abs(number).between(1e7, 1e27)
    return when(is_large, plain_decimal).when(~isnan(number), number.cast("string"))
