"""Test lookups above the broadcast threshold: salting, Bloom filters and column name collisions."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from claimsieve import Columns, score_claims
from claimsieve.functions.names import named
from claimsieve.operators.bloom import BloomFilter
from claimsieve.operators.lookup import attach, attach_all, attach_rare
from claimsieve.operators.numbering import (
    materialize_with_row_numbers,
    with_row_numbers,
)
from claimsieve.operators.salting import deterministic_row_salt
from claimsieve.operators.sampling import seeded_shuffle
from claimsieve.reports.selection import expand_by_saved_filter, single_filter
from claimsieve.sources.tables import read_claims
from claimsieve.sources.workspace import materialize
from tests.support.comparison import assert_same_table
from tests.support.plans import (
    NO_BROADCAST_NO_AQE_CONF,
    most_common_value_share,
    sum_operator_metric,
    get_physical_plan,
)
from tests.support.session import LARGE_DATA_CONF, settings

HELPER_NAMES = (
    "_origin _Origin_ _salt _salt_ _key_hash _pieces _lookup_key _may_match _rare_key _combination "
    "_hash _block _word_0 _range _serial _rows _first _shift _whole _draw _before _copy _copies "
    "_from _scope _filters _metadata population draw_no with.dot with`tick"
).split()


@pytest.fixture(scope="module")
def one_hot_file(spark):
    """Return a DataFrame backed by two files, one containing only duplicates of a single row."""
    key = when(col("id") < 40_000, 0).otherwise(col("id") % 5_000)
    return materialize(spark.range(80_000, numPartitions=2).select(key.alias("key")))


def test_hot_key_in_single_file_is_distributed_across_tasks(spark, one_hot_file):
    lookup_df = materialize(spark.range(5_000).selectExpr("id AS key", "id AS same"))
    computed_df = spark.range(80_000, numPartitions=1).selectExpr(
        "id", "id % 2 * id % 5000 AS key"
    )
    for df in (one_hot_file.filter("key >= 0"), computed_df):
        with settings(spark, NO_BROADCAST_NO_AQE_CONF):
            joined = materialize(attach(df, lookup_df, "key"))
        assert joined.filter("key = same").count() == 80_000
        assert most_common_value_share(joined, "_metadata.file_path") < 0.1


def test_row_salt_is_independent_of_order_within_partition(spark):
    df = spark.range(1_000).repartition(3, "id")
    asc_df = df.sortWithinPartitions("id")
    desc_df = df.sortWithinPartitions(desc("id"))
    assert_same_table(
        *[
            sorted_df.withColumn("origin", deterministic_row_salt(sorted_df))
            for sorted_df in (asc_df, desc_df)
        ]
    )


@pytest.mark.parametrize(("most_bytes", "passing"), [(2**20, 0.005), (6_400, 0.9)])
def test_bloom_filter_respects_size_limit_without_false_negatives(
    spark, most_bytes, passing
):
    bloom = BloomFilter(spark.range(20_000), xxhash64("id"), most_bytes=most_bytes)
    candidates = bloom.probe(spark.range(120_000), xxhash64("id"), "passes").filter(
        "passes"
    )
    true_positives, false_positives = candidates.agg(
        count_if(col("id") < 20_000), count("*") - 20_000
    ).first()
    assert (
        true_positives == 20_000
        and false_positives < passing * 100_000
        and bloom.blocks * 64 <= most_bytes
    )


def test_only_rows_passing_bloom_filter_are_shuffled(spark):
    df = materialize(
        spark.range(200_000).selectExpr("nullif(int(id), 7) AS key", "id AS own")
    )
    sparse_lookup = materialize(
        spark.range(0, 200_000, 50).selectExpr("id AS key", "-id AS found")
    ), ["key"]
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined = attach_rare(df, sparse_lookup)
        result = joined.toArrow()
        assert sum_operator_metric(joined, "shuffleRecordsWritten") < 2.2 * 4_000
    assert_same_table(result, attach_all(df, sparse_lookup))


def test_full_claim_rows_are_shuffled_once_without_broadcast(spark, data_dir, capsys):
    claims = read_claims(spark, data_dir)
    with settings(spark, LARGE_DATA_CONF):
        scored = score_claims(claims)
        plan = get_physical_plan(scored, capsys)
        result = scored.toArrow()
    assert len(re.findall(r"\) Exchange\nInput.*claim_id", plan)) == 1
    assert_same_table(result, score_claims(claims))


@pytest.mark.parametrize("plan", [{}, LARGE_DATA_CONF])
def test_input_columns_colliding_with_helper_columns_are_preserved(
    spark, awkward_dir, plan
):
    claims = read_claims(spark, awkward_dir)
    duplicates = claims.limit(1).withColumn(
        "copy", explode(sequence(lit(1), lit(5_000)))
    )
    extra_columns = [lit(name).alias(name) for name in HELPER_NAMES]
    claims = materialize(
        claims.union(duplicates.drop("copy")).select("*", *extra_columns)
    )
    with settings(spark, plan):
        scored = materialize(score_claims(claims))
        results = [
            expand_by_saved_filter(scored, single_filter(spark)),
            with_row_numbers(scored, "claim_id"),
            materialize_with_row_numbers(scored, "claim_id"),
            seeded_shuffle(claims, "claim_id", seed=1),
        ]
        for result in results:
            value_counts = result.groupBy(*map(named, HELPER_NAMES)).count().collect()
            assert value_counts == [(*HELPER_NAMES, claims.count())]
    assert scored.columns[: len(claims.columns)] == claims.columns


def test_rules_accept_input_columns_colliding_with_internal_columns(spark, awkward_dir):
    claims = read_claims(spark, awkward_dir)
    columns = Columns("z_score", "claims", "_cell", "_value", "window_claims")
    column_mapping = dict(zip(vars(Columns()).values(), vars(columns).values()))
    scored = score_claims(claims.withColumnsRenamed(column_mapping), columns=columns)
    assert_same_table(scored, score_claims(claims).withColumnsRenamed(column_mapping))
