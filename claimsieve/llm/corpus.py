"""Shared operator utilities: corpus loading, document keys and step materialization."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    to_json,
    transform,
    xxhash64,
)

from claimsieve.sources.workspace import materialize_step

DOC_KEY_COLUMNS = ("_id", "_content")

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> dict[str, Column]:
    """Build the two non-null `DOC_KEY_COLUMNS`, which sort documents by `doc_id`, nulls last.

    Rows with the same id but different text are distinct documents. Rows that match on both are
    duplicates. The key depends only on the row, so it is deterministic across task retries.
    """
    return {
        "_id": coalesce(col("doc_id").cast("long"), lit(_MAX_ID)),
        "_content": xxhash64("text", isnull("doc_id")),
    }


def null_to_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Sanitize `text` for Python: null becomes empty and invalid UTF-8 bytes become U+FFFD."""
    return make_valid_utf8(null_to_empty("text"))


def word_count(name: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(name), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` reuses it or loops over it."""
    return transform(array(value), lambda bound: body(bound))[0]


def project(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select only the given expressions, aliased to their keyword names."""
    return rows.select(*[value.alias(name) for name, value in columns.items()])


def with_temp_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns, renaming the input columns to avoid name collisions."""
    input_aliases = [f"_aside_{index}" for index in range(len(rows.columns))]
    return rows.select("*", *temp_columns.values()).toDF(*input_aliases, *temp_columns)


def restore_columns(
    rows: DataFrame, original: DataFrame, **results: Column
) -> DataFrame:
    """Undo `with_temp_columns`. Each result replaces the column of the same name or is appended."""
    columns, remaining = [], dict(results)
    for index, name in enumerate(original.columns):
        if name.lower() in remaining:
            columns.append(remaining.pop(name.lower()).alias(name.lower()))
        elif name.lower() not in results:
            columns.append(col(f"_aside_{index}").alias(name))
    return rows.select(
        *columns, *[value.alias(name) for name, value in remaining.items()]
    )


def select_distinct_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per document key in `keys`, deduplicating before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("_others")
    )
    metadata_json = to_json(struct(docs.colRegex("`(?i)(?!text$).*`")))
    ranked = with_temp_columns(
        docs, **document_key(), _others=xxhash64(metadata_json)
    ).withColumn("_copy", row_number)
    return restore_columns(
        ranked.filter(col("_copy") == 1).join(keys, list(DOC_KEY_COLUMNS), "left_semi"),
        docs,
    )


def materialize_and_clean_up(
    spark: SparkSession, step: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a step's result in the shared folder and delete its intermediate files.

    Every query in a step ends in a materialized table, so shuffle files are removed after each
    write instead of waiting for garbage collection. Spark only supports this per session, so while
    a step runs, it also applies to completed queries on other threads. If `_SHUFFLE_CLEANUP_CONF`
    is already set, to either value, the session config is left unchanged.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize_step(spark, step)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_step(spark, step)
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
