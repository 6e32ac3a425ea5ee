"""Find candidate duplicate rows without shuffling the full dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from claimsieve.operators.bloom import BloomFilter
from claimsieve.sources.workspace import materialize, small_tasks

# A shorter fingerprint is cheaper to shuffle. Hash collisions only cost extra comparisons.
_FINGERPRINT_BITS = 40


def split_duplicate_candidates(
    df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into possible duplicates and rows with a known unique key.

    Only a fingerprint of each key is shuffled. Nulls are treated as equal.
    """
    fingerprint = shiftrightunsigned(xxhash64(*keys), 64 - _FINGERPRINT_BITS)
    counts = df.groupBy(fingerprint.alias("fingerprint")).count()
    with small_tasks(df):
        duplicate_fingerprints = materialize(
            counts.filter(col("count") > 1).drop("count")
        )
    return BloomFilter(duplicate_fingerprints, xxhash64("fingerprint")).split(
        df, xxhash64(fingerprint)
    )
