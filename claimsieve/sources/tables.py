"""Readers for the Parquet tables of a claims warehouse, stored in a single folder."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from claimsieve.functions.names import named
from claimsieve.operators.repeats import split_duplicate_candidates
from claimsieve.schema import TABLE_SCHEMAS
from claimsieve.sources.workspace import is_large_scan


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claims table, including duplicate rows."""
    return read_table(spark, data_dir, "claims")


def deduplicate_claims(claims: DataFrame, *columns: str) -> DataFrame:
    """Return one row per claim, with its id and the given columns (all columns by default).

    Rows that share a claim id are exact duplicates, so `distinct` is enough. It runs as a hash
    aggregate that collapses duplicates before the shuffle, however many there are.

    For a large stored table, duplicate ids are detected eagerly, when this function is called, and
    only their rows are deduplicated. The table is then scanned three times but not shuffled.
    """
    df = claims.select("claim_id", *columns) if columns else claims
    if not is_large_scan(df):
        return df.distinct()
    duplicate_candidates, unique_rows = split_duplicate_candidates(df, "claim_id")
    # `distinct` normalizes -0.0 to 0.0. Adding zero does the same for the rows that bypass it.
    normalized_doubles = {
        name: named(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"
    }
    return unique_rows.withColumns(normalized_doubles).union(
        duplicate_candidates.distinct()
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], *columns: str
) -> DataFrame:
    """Build a small DataFrame from one or more literal rows without using Python workers."""
    structs = [struct(*[lit(value) for value in row]) for row in rows]
    return (
        spark.range(1, numPartitions=1).select(inline(array(*structs))).toDF(*columns)
    )
