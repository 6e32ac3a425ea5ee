"""Salt hot join keys so that a skewed key is spread across multiple tasks.

Adaptive query execution alone is not enough: it detects skew by compressed size, so it misses
heavily duplicated rows, and it cannot split the output of a single map task.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DoubleType, FloatType, VariantType

from claimsieve.functions.names import named, make_temp_column_names
from claimsieve.sources.workspace import materialize

# Fraction of rows sampled to detect hot keys, and the minimum sample count for a key to qualify.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20

# Salt buckets are sized so that this many fill an average shuffle partition.
_SALTS_PER_PARTITION = 4


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deterministic_row_salt(df: DataFrame) -> Column:
    """Return a salt that distributes rows, even within one file, and is stable across task retries.

    A random number or a counter is unsafe: after executor loss, recomputed rows could land in
    different partitions and be dropped or duplicated. Parquet rows are salted by file path and row
    index. Other rows are salted by partition ID and column values, excluding types whose values
    can depend on aggregation order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        hash_cols = [metadata["file_path"], metadata["row_index"]]
        df.select(*hash_cols)
    except AnalysisException:
        name_counts = Counter(name.lower() for name in df.columns)
        hash_cols = [
            named(field.name)
            for field in df.schema
            if name_counts[field.name.lower()] == 1
            and isinstance(field.dataType, AtomicType)
            and not isinstance(field.dataType, (DoubleType, FloatType, VariantType))
        ]
    return shiftrightunsigned(xxhash64(lit(0), *hash_cols), 2) + spark_partition_id()


@dataclass(frozen=True)
class HotKeys:
    """Keys that need salting, as a materialized table of `key_hash` and salt count (`pieces`)."""

    key_hash: Column
    pieces: DataFrame

    @classmethod
    def find(cls, df: DataFrame, key_hash: Column) -> "HotKeys | None":
        """Detect hot keys from a sample of the rows. Missing one does not affect correctness."""
        sample = df.select(key_hash.alias("key_hash")).sample(_SAMPLE_FRACTION, seed=0)
        key_counts = sample.groupBy("key_hash").count()
        key_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
        salt_count = ceil(key_fraction * shuffle_partitions(df) * _SALTS_PER_PARTITION)
        hot_keys = materialize(
            key_counts.filter(col("count") >= _MIN_SAMPLE_COUNT)
            .select("key_hash", salt_count.alias("pieces"))
            .filter(col("pieces") > 1)
        )
        return None if hot_keys.isEmpty() else cls(key_hash, hot_keys)

    def one_salt(self, df: DataFrame, row_salt_col: str, salt_col: str) -> DataFrame:
        """Assign each row a salt bucket from the `deterministic_row_salt` in `row_salt_col`."""
        joined, salt_count_col = self._with_pieces(df)
        return joined.withColumn(
            salt_col, col(row_salt_col) % col(salt_count_col)
        ).drop(salt_count_col)

    def every_salt(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        joined, salt_count_col = self._with_pieces(df)
        salts = explode(sequence(lit(0), col(salt_count_col) - 1))
        return joined.withColumn(salt_col, salts).drop(salt_count_col)

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._join_hashes(df, "inner")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._join_hashes(df, "left_anti")

    def _join_hashes(self, df: DataFrame, how: str) -> DataFrame:
        [hash_col] = make_temp_column_names(df, "key_hash")
        hot_keys = broadcast(self.pieces.select(col("key_hash").alias(hash_col)))
        return df.join(hot_keys, self.key_hash == col(hash_col), how).drop(hash_col)

    def _with_pieces(self, df: DataFrame) -> tuple[DataFrame, str]:
        hash_col, salt_count_col = make_temp_column_names(df, "key_hash", "pieces")
        # Safe to broadcast at any data size: fewer hot keys than salt buckets, two numbers each.
        hot_keys = broadcast(self.pieces.toDF(hash_col, salt_count_col))
        joined = df.join(hot_keys, self.key_hash == col(hash_col), "left").drop(
            hash_col
        )
        return (
            joined.withColumn(salt_count_col, coalesce(salt_count_col, lit(1))),
            salt_count_col,
        )
