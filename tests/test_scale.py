"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    lit,
    md5,
    spark_partition_id,
    when,
    xxhash64,
)

from claimsieve import score_claims
from claimsieve.jobs.screening import refresh_snapshot
from claimsieve.operators.clustering import BUCKET_COLUMN
from claimsieve.operators.lookup import attach, repeated_matching
from claimsieve.operators.numbering import top_k_per_group
from claimsieve.operators.overlap import generate_owner_pairs
from claimsieve.reports.boxplots import box_stats, filtered_box_points
from claimsieve.reports.panels import portfolio_kpis
from claimsieve.reports.selection import (
    prefilter_claims,
    expand_by_employer_list,
    select_claims,
    single_filter,
)
from claimsieve.reports.worklist import flagged_claims, flagged_worklist
from claimsieve.rules.frequency import burst_patients
from claimsieve.rules.provider import provider_stats
from claimsieve.sources.tables import read_claims, read_tables
from claimsieve.sources.upserts import UpsertTable
from claimsieve.sources.workspace import materialize, repartition_across_cores
from tests.support.books import claim, day
from tests.support.comparison import assert_same_table
from tests.support.plans import (
    NO_BROADCAST_NO_AQE_CONF,
    most_common_value_share,
    sum_operator_metric,
    get_physical_plan,
)
from tests.support.session import settings

ROW_COUNT = 90_000


@pytest.fixture(scope="module")
def skewed_claims(spark):
    """Return claims where a third of the rows duplicate one claim, skewing every key."""
    claim_index = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    overrides = {
        "claim_id": md5(claim_index.cast("string")),
        "patient_id": (claim_index % 20_000).cast("string"),
        "provider_id": (claim_index % 1_000).cast("string"),
        "diagnosis_category": (claim_index % 10).cast("string"),
        "claim_amount": (claim_index % 977).cast("double"),
        "visit_date": date_add(lit(day(0)), (claim_index % 503).cast("int")),
    }
    columns = {name: lit(value) for name, value in claim(0).items()} | overrides
    return materialize(
        spark.range(ROW_COUNT, numPartitions=30).withColumns(columns).drop("id")
    )


def test_scoring_does_not_shuffle_claims_when_baseline_is_small(
    spark, sample_dir, capsys
):
    plan = get_physical_plan(score_claims(read_claims(spark, sample_dir)), capsys)
    assert plan.count("claims.parquet") == 1
    assert not re.search(r"\bExchange|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("fit", "columns"),
    [
        (provider_stats, "provider_id:string,claim_amount:double"),
        (burst_patients, "patient_id:string,visit_date:date"),
    ],
)
def test_rule_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, sample_dir, capsys, fit, columns
):
    plan = get_physical_plan(fit(read_claims(spark, sample_dir)), capsys)
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "PushedFilters: [IsNotNull" in plan
    assert plan.index("partial_") < plan.index("hashpartitioning")


def test_filters_are_pushed_down_to_snapshot_scan(spark, sample_dir, tmp_path, capsys):
    snapshot = refresh_snapshot(read_claims(spark, sample_dir), str(tmp_path)).read(
        "scored"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 500}):
        plan = get_physical_plan(
            select_claims(snapshot, ["EMP001"], only_flagged=True), capsys
        )
    assert "EqualTo(employer_id,EMP001)" in plan
    assert re.search(r"PartitionFilters: .*, is_flagged#\d+\]", plan)
    assert "claims.parquet" not in plan


def test_flagged_only_report_prunes_unflagged_partition(spark, sample_dir, tmp_path):
    snapshot = refresh_snapshot(read_claims(spark, sample_dir), str(tmp_path)).read(
        "scored"
    )
    num_flagged_files = len(list(tmp_path.glob("*/scored/is_flagged=true/*.parquet")))
    assert 0 < num_flagged_files < len(snapshot.inputFiles())
    assert_same_table(snapshot, score_claims(read_claims(spark, sample_dir)))
    filters = single_filter(spark, ["EMP001", "EMP002"], only_flagged=True)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        kpis = portfolio_kpis(prefilter_claims(snapshot, filters), filters)
        for report in (flagged_claims(snapshot), kpis):
            assert (
                report.collect()
                and sum_operator_metric(report, "numFiles") == num_flagged_files
            )
    assert_same_table(kpis, portfolio_kpis(snapshot, filters))


def test_repartitions_only_when_most_cores_would_be_idle(spark):
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.range(num_cores * 80_000, numPartitions=num_cores).select(
        xxhash64("id").alias("noise")
    )
    single_file_df = materialize(df.coalesce(1))
    repartitioned = materialize(repartition_across_cores(single_file_df))
    assert len(repartitioned.inputFiles()) == num_cores
    assert repartitioned.count() == df.count() and repartitioned.exceptAll(df).isEmpty()
    large_join = spark.range(10**12).join(
        single_file_df, col("id") == col("noise"), "left"
    )
    for input_df in (df, large_join, *map(materialize, [df, df.limit(9), df.limit(0)])):
        assert repartition_across_cores(input_df) is input_df
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512k"}):
        assert repartition_across_cores(single_file_df) is single_file_df


def test_only_candidate_outliers_are_exploded_per_filter(spark, sample_dir):
    claims, filters = read_tables(spark, sample_dir, "claims", "saved_filters")
    scored = materialize(score_claims(claims))
    stats = materialize(box_stats(scored, filters))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        outliers = filtered_box_points(scored, filters, stats)
        assert outliers.collect()
    # Generate emits two rows for each claim matched against the filters, one per scope.
    assert (
        sum_operator_metric(outliers, "numOutputRows", "Generate") / 2
        < 0.4 * claims.count()
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed_claims, capsys):
    plan = get_physical_plan(
        top_k_per_group(skewed_claims, 3, "provider_id", "claim_amount"), capsys
    )
    assert plan.index("row_number(), 3, Partial") < plan.index("hashpartitioning")


def test_pair_generation_spreads_hot_member_across_tasks(spark):
    owners = spark.range(3_000).selectExpr(
        "id AS owner", "'walk-in' AS member", "3000 AS reach"
    )
    with settings(
        spark, {**NO_BROADCAST_NO_AQE_CONF, "spark.sql.adaptive.enabled": True}
    ):
        partitions = (
            generate_owner_pairs(materialize(owners))
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    pair_counts = [count for _, count in partitions]
    assert sum(pair_counts) == 3_000 * 2_999 // 2 and max(pair_counts) < 0.1 * sum(
        pair_counts
    )


def test_hot_key_is_split_when_join_key_types_differ(spark, skewed_claims):
    df = skewed_claims.select(col("provider_id").cast("int").alias("id"))
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined = materialize(
            attach(df, spark.range(1_000).withColumn("same", col("id")), "id")
        )
    assert joined.filter("id = same").count() == ROW_COUNT
    assert most_common_value_share(joined, "_metadata.file_path") < 0.1


def test_all_employer_filters_are_not_used_as_shuffle_key(spark, awkward_dir, capsys):
    claims, saved_filters = read_tables(spark, awkward_dir, "claims", "saved_filters")
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        selected = expand_by_employer_list(claims, saved_filters)
        assert not re.search(
            r"explode\(array\(\*|Cartesian|NestedLoop",
            get_physical_plan(selected, capsys),
        )
        selected = selected.toArrow()
    assert_same_table(selected, expand_by_employer_list(claims, saved_filters))


def test_repeated_matching_shuffles_rows_only_once(spark, skewed_claims, capsys):
    df = skewed_claims.select("claim_id", "provider_id")
    providers = materialize(df.select("provider_id").distinct())
    with settings(spark, NO_BROADCAST_NO_AQE_CONF), repeated_matching(
        df, "provider_id"
    ) as match:
        match(providers).explain()
        assert (
            "Exchange" not in capsys.readouterr().out.partition("InMemoryTableScan")[0]
        )
        matched = materialize(match(providers))
    assert (
        matched.count() == ROW_COUNT
        and most_common_value_share(matched, "_metadata.file_path") < 0.1
    )


def test_upsert_table_point_lookup_prunes_to_one_file(spark, tmp_path, capsys):
    table = UpsertTable(spark, str(tmp_path), "id long", ["id"])
    with settings(
        spark, {**NO_BROADCAST_NO_AQE_CONF, "spark.sql.maxMetadataStringLength": 500}
    ):
        table.upsert(spark.range(ROW_COUNT, numPartitions=1))
        matched = table.rows_for(spark.range(7, 8))
        plan = get_physical_plan(matched, capsys)
    bucket_match = re.search(
        rf"PushedFilters.*GreaterThanOrEqual\({BUCKET_COLUMN},(\d+)", plan
    )
    assert matched.collect() == [(7,)]
    rows_by_file = spark.read.parquet(*matched.inputFiles()).groupBy(
        "_metadata.file_path"
    )
    ranges = rows_by_file.agg(F.min(BUCKET_COLUMN), F.max(BUCKET_COLUMN)).collect()
    assert (
        len(ranges) == 30
        and sum(low <= int(bucket_match[1]) <= high for _, low, high in ranges) == 1
    )


def test_hot_keys_are_split_when_broadcast_is_disabled(spark, skewed_claims):
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        scored = materialize(score_claims(skewed_claims))
        worklist = flagged_worklist(scored)
    assert_same_table(scored, score_claims(skewed_claims))
    assert most_common_value_share(scored, "_metadata.file_path") < 0.1

    range_partitioned = spark.read.schema("claim_id string").parquet(
        *worklist.inputFiles()
    )
    assert most_common_value_share(range_partitioned, "_metadata.file_path") < 0.2
    num_flagged = scored.filter("is_flagged").count()
    assert num_flagged >= ROW_COUNT // 3
    assert worklist.agg(count_distinct("position"), F.max("position")).first() == (
        num_flagged,
        num_flagged,
    )
