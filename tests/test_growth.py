"""Scalability tests: larger tables should add tasks, not increase task size or number of passes."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit, nanvl, pmod, when

from claimsieve.investigation.patients import claim_velocity
from claimsieve.jobs.reviewer_report import publish_reviewer_report
from claimsieve.operators.clustering import BUCKET_COLUMN, build_bucket_filter
from claimsieve.operators.lookup import attach_all, attach_rare
from claimsieve.rules.frequency import burst_patients
from claimsieve.sources import workspace
from claimsieve.sources.claim_store import ClaimStore
from claimsieve.sources.tables import deduplicate_claims
from claimsieve.sources.upserts import UpsertTable
from claimsieve.sources.workspace import materialize
from claimsieve.streaming.current_claims import (
    read_provider_scores,
    start_provider_scores,
)
from claimsieve.streaming.runner import read_feed
from tests.support.books import claim, day
from tests.support.comparison import assert_same_table
from tests.support.plans import get_physical_plan, stage_metric
from tests.support.session import settings


def test_bucket_filter_for_sparse_keys_is_compact_and_prunes_large_gap(spark):
    lookup_keys = spark.range(0, 500_000, 100).union(spark.range(900_000, 900_100))
    bucket_filter = build_bucket_filter(lookup_keys, col("id"))
    assert str(bucket_filter).count(BUCKET_COLUMN) <= 5
    assert lookup_keys.toDF(BUCKET_COLUMN).filter(bucket_filter).count() == 5_100
    assert (
        spark.range(500_000, 900_000)
        .toDF(BUCKET_COLUMN)
        .filter(bucket_filter)
        .isEmpty()
    )


@pytest.mark.parametrize("keys", [1, 2, 3, 64])
def test_bucket_filter_for_few_keys_keeps_only_matching_and_null_buckets(spark, keys):
    bucket_filter = build_bucket_filter(
        spark.range(keys), col("id") * col("id") * 2 - 50
    )
    buckets = (
        spark.range(-99, 9_000).union(spark.sql("SELECT NULL")).toDF(BUCKET_COLUMN)
    )
    matched = {bucket for (bucket,) in buckets.filter(bucket_filter).collect()}
    assert matched == {None} | {key * key * 2 - 50 for key in range(keys)}


ROW_COUNT = 12_000

# Makes the claims too large to broadcast and too large for the configured partition count.
LOW_SIZE_LIMITS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "20k",
    "spark.sql.shuffle.partitions": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture(scope="module")
def claims(spark):
    """Return skewed synthetic claims: one patient and one provider each have a third of them."""
    overrides = {
        "claim_id": "md5(string(id))",
        "patient_id": "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 97 > 0 THEN string(id % 1500) END",
        "provider_id": "CASE WHEN id % 9 < 3 THEN 'hot' WHEN id % 89 > 0 THEN string(id % 400) END",
        "employer_id": "string(id % 2)",
        "claim_amount": "CASE WHEN id % 31 = 0 THEN double('NaN') WHEN id % 7 > 0 THEN id % 50 END",
    }
    columns = {name: lit(value) for name, value in claim(0).items()}
    columns |= {name: expr(value) for name, value in overrides.items()}
    visit_date = date_add(lit(day(0)), pmod(F.hash("id"), lit(120)))
    columns["visit_date"] = when(col("id") % 83 > 0, visit_date)
    return materialize(
        spark.range(ROW_COUNT, numPartitions=2).withColumns(columns).drop("id")
    )


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the rows-per-task target so that the claims require twelve tasks."""
    monkeypatch.setattr(workspace, "_TASK_ROWS", ROW_COUNT // 12, raising=False)


def test_deduplication_task_count_scales_with_table_size(spark, claims, tiny_tasks):
    with (
        settings(spark, LOW_SIZE_LIMITS_CONF),
        stage_metric(spark, "shuffleReadRecords") as shuffle_records,
        stage_metric(spark, "numTasks") as task_counts,
    ):
        original_conf = spark.conf.getAll
        deduplicated = deduplicate_claims(claims)
        assert spark.conf.getAll == original_conf
    assert [
        tasks
        for rows, tasks in zip(shuffle_records, task_counts)
        if rows > ROW_COUNT / 2
    ] == [12]
    assert deduplicated.count() == ROW_COUNT


def test_burst_detection_preaggregates_hot_keys_and_shuffles_once(spark, claims):
    with (
        settings(spark, LOW_SIZE_LIMITS_CONF),
        stage_metric(spark, "shuffleWriteRecords") as shuffle_records,
    ):
        bursts = burst_patients(claims).toArrow()
    assert sum(shuffle_records) < 0.8 * ROW_COUNT
    assert "hot" in bursts["patient_id"].to_pylist() and 100 < bursts.num_rows < 1_000
    assert_same_table(bursts, burst_patients(claims))


@pytest.mark.parametrize("rare_keys", [10, 1_500])
def test_hot_key_rows_are_not_shuffled_when_lookup_exceeds_broadcast_threshold(
    spark, rare_keys
):
    key_expr = (
        "CASE WHEN id % 10 > 0 THEN id % 50 WHEN id % 70 > 0 THEN id DIV 10 END AS key"
    )
    df = materialize(spark.range(40_000).selectExpr("id", key_expr))
    scores = materialize(
        spark.range(0, 3_000, 1, 1).selectExpr("id AS key", "md5(hex(id)) AS z")
    )
    notes = spark.range(0, 7 * rare_keys, 7, 1).selectExpr("id", "md5(hex(id)) AS note")
    sparse_lookup = materialize(notes), ["id"]
    with (
        settings(
            spark,
            LOW_SIZE_LIMITS_CONF
            | {"spark.sql.adaptive.autoBroadcastJoinThreshold": -1},
        ),
        stage_metric(spark, "shuffleWriteRecords") as shuffle_records,
    ):
        actual = attach_rare(df, sparse_lookup, after=[(scores, ["key"])]).toArrow()
    assert max(shuffle_records) < 10_000
    assert_same_table(actual, attach_all(df, (scores, ["key"]), sparse_lookup))


def test_worklists_are_shuffled_once_and_stored_in_order(
    spark, claims, tmp_path, monkeypatch
):
    monkeypatch.setattr("claimsieve.reports.worklist._PAGE_CLAIMS", 700, raising=False)
    scored = claims.withColumns(
        {"is_flagged": lit(True), "flag_reasons": lit("by hand")}
    )
    employer_lists = [None, ["0"], [], ["1", "0"], ["1"], ["unknown"]]
    schema = "filter_id long, employer_ids array<string>, only_flagged boolean"
    filters = spark.createDataFrame(
        [(*pair, False) for pair in enumerate(employer_lists)], schema
    )
    filters = materialize(filters.coalesce(1))
    with (
        settings(spark, LOW_SIZE_LIMITS_CONF),
        stage_metric(spark, "shuffleWriteRecords") as shuffle_records,
    ):
        publish_reviewer_report(scored, filters, str(tmp_path))
    assert [rows for rows in shuffle_records if rows > ROW_COUNT] == [4 * ROW_COUNT]

    ranked = claims.orderBy(
        nanvl("claim_amount", lit(None)).desc(), "claim_id"
    ).collect()
    expected = []
    for filter_id, employers in enumerate(employer_lists):
        claim_ids = [
            row.claim_id
            for row in ranked
            if not employers or row.employer_id in employers
        ]
        expected += [(filter_id, *pair) for pair in enumerate(claim_ids, 1)]
    files = sorted(tmp_path.glob("*/worklist/*.parquet"))
    stored = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [
        (row["filter_id"], row["position"], row["claim_id"]) for row in stored
    ] == expected


def test_claim_store_sort_task_count_scales_with_table_size(
    spark, claims, tmp_path, tiny_tasks
):
    store = ClaimStore(spark, str(tmp_path))
    with settings(spark, LOW_SIZE_LIMITS_CONF):
        store.initialize(claims)
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("*/rows/*.parquet")
    ]
    assert max(row_counts) < ROW_COUNT / 6
    assert_same_table(store.claims().drop("last_change_id"), claims)


def test_velocity_shuffles_claims_once_per_grouping_key(spark, claims):
    with (
        settings(spark, LOW_SIZE_LIMITS_CONF),
        stage_metric(spark, "shuffleWriteRecords") as shuffle_records,
    ):
        actual = {row[0]: row[1:] for row in claim_velocity(claims).collect()}
    assert sum(shuffle_records) < 3.2 * ROW_COUNT

    rows = claims.collect()
    visits = [(row.asDict(), row.visit_date) for row in rows if row.visit_date]

    def compute_velocity(row, key):
        entity_id, date = row[key], row.visit_date
        if entity_id is None or date is None:
            return None, None, None
        history = [
            ((date - visit_date).days, visit["claim_amount"])
            for visit, visit_date in visits
            if visit[key] == entity_id
        ]
        amounts = [amount or 0 for days_ago, amount in history if 0 <= days_ago <= 30]
        gap_days = min(
            (days_ago for days_ago, _ in history if days_ago > 0), default=None
        )
        return len(amounts), sum(amount for amount in amounts if amount > 0), gap_days

    assert len(actual) == ROW_COUNT
    for row in rows[::17]:
        expected = (
            compute_velocity(row, "patient_id")
            + compute_velocity(row, "provider_id")[:2]
        )
        assert actual[row.claim_id] == expected


def test_provider_sums_task_count_scales_with_table_size(
    spark, claims, tmp_path, tiny_tasks
):
    (tmp_path / "feed").mkdir()
    feed = read_feed(spark, f"{tmp_path}/feed", "claim_changes")
    folder = f"{tmp_path}/job"
    with settings(spark, LOW_SIZE_LIMITS_CONF):
        start_provider_scores(feed, claims, folder).awaitTermination()
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("job/sums/*/rows/*.parquet")
    ]
    assert max(row_counts) < sum(row_counts) / 6
    providers = claims.select("provider_id").dropna().distinct()
    assert_same_table(
        read_provider_scores(spark, folder).select("provider_id"), providers
    )


def test_large_batch_keys_are_not_broadcast(spark, claims, tmp_path, capsys):
    table = UpsertTable(spark, str(tmp_path), claims.schema, ["claim_id"])
    table.upsert(claims)
    table.upsert(claims)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "150k"}):
        matched = table.rows_for(claims)
        plan = get_physical_plan(matched, capsys)
        assert "HashJoin LeftSemi" not in plan and "HashJoin LeftAnti" not in plan
        assert_same_table(matched, claims)
