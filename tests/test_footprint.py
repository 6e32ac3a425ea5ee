"""Tests for job shuffle volume, storage and memory use when tables are too large to broadcast."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    date_add,
    left,
    lit,
    sha2,
    when,
)

from claimsieve import score_claims
from claimsieve.jobs.cleaning import clean_and_screen
from claimsieve.jobs.screening import _publish_screening, partition_snapshot
from claimsieve.models.fraud import predict_audit_priorities
from claimsieve.models.signals import SIGNAL_THRESHOLDS, _first_reports, with_signals
from claimsieve.operators.lookup import repeated_matching
from claimsieve.operators.sampling import seeded_shuffle
from claimsieve.plans import generating
from claimsieve.rules.settings import THRESHOLDS
from claimsieve.sources.claim_store import ClaimStore
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.tables import deduplicate_claims
from claimsieve.sources.upserts import UpsertTable
from claimsieve.sources.workspace import materialize, small_splits
from claimsieve.streaming.adaptive import _provider_sums_by_step
from claimsieve.streaming.running_rules import (
    compute_provider_increments,
    stats_from_sums,
)
from claimsieve.synthetic.planting import inject_spikes
from tests.support.books import audit, claim, make_claims_df, day, table
from tests.support.comparison import assert_same_table
from tests.support.plans import stage_metric
from tests.support.session import LARGE_DATA_CONF, settings

ROW_COUNT = 6_000

# Size of the incompressible payload in each claim_id and employer_id value.
PAYLOAD_BYTES = 256
TABLE_BYTES = ROW_COUNT * 2 * PAYLOAD_BYTES


def random_payload(salt):
    hashes = [sha2(concat(lit(f"{salt}{suffix}"), "id"), 512) for suffix in "ab"]
    return concat(*hashes)


@pytest.fixture(scope="module")
def claims(spark):
    """Return wide synthetic claims stored in six files, with 1% of the claims duplicated."""
    row_id = col("id")
    overrides = {
        "claim_id": random_payload("claim"),
        "employer_id": random_payload("employer"),
        "patient_id": (row_id % (ROW_COUNT - 50)).cast("string"),
        "provider_id": (row_id % 50).cast("string"),
        "claim_amount": when(row_id % 50 == 1, 900.0).otherwise(100.0),
        "report_date": date_add(lit(day(0)), (row_id / 1_000).cast("int")),
    }
    columns = {name: lit(value) for name, value in claim(0).items()} | overrides
    ids = spark.range(ROW_COUNT).union(spark.range(0, ROW_COUNT, 100)).repartition(6)
    return materialize(ids.withColumns(columns).drop("id"))


def test_stored_tables_use_zstd_compression(spark, claims, tmp_path):
    committed = (
        CommitFolder(spark, str(tmp_path)).commit({"claims": claims}).read("claims")
    )
    for file in (claims.inputFiles()[0], committed.inputFiles()[0]):
        metadata = pq.read_metadata(file.removeprefix("file://"))
        assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_snapshot_is_sorted_in_small_splits(spark, claims, tmp_path):
    with settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        scored = partition_snapshot(claims.withColumn("is_flagged", lit(False)))
        stored = (
            CommitFolder(spark, str(tmp_path)).commit({"scored": scored}).read("scored")
        )
    assert len(stored.inputFiles()) > 1 and stored.count() == claims.count()


@pytest.mark.parametrize(("own", "used"), [(None, 2**24), ("1g", 2**24), ("1m", 2**20)])
def test_split_size_is_restored_after_overlapping_contexts(spark, own, used):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, {conf_key: own} if own else {}):
        contexts = [small_splits(spark), small_splits(spark)]
        for context in contexts:
            context.__enter__()
        for context in contexts:
            assert spark.conf.get(conf_key) == str(used)
            context.__exit__(None, None, None)
        assert spark.conf.get(conf_key, None) == own


def test_inject_spikes_does_not_shuffle_unaffected_claims(spark, claims):
    distinct = materialize(
        claims.distinct().withColumn("claim_id", left("claim_id", lit(16)))
    )
    with (
        settings(spark, LARGE_DATA_CONF),
        stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes,
    ):
        spiked = inject_spikes(distinct).toArrow()
    assert sum(shuffle_bytes) < 0.4 * TABLE_BYTES
    assert_same_table(spiked, inject_spikes(distinct))


def test_deduplication_shuffles_only_duplicate_claims(spark, claims):
    with (
        settings(spark, LARGE_DATA_CONF),
        stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes,
    ):
        deduplicated = deduplicate_claims(claims).toArrow()
    assert sum(shuffle_bytes) < 0.2 * TABLE_BYTES
    assert_same_table(deduplicated, claims.distinct())


def test_large_table_deduplication_matches_distinct_for_null_nan_and_signed_zero(spark):
    ids = [None, None, None, "a", "a", "b", "b", "c"]
    amounts = [1.0, 1.0, None, 0.0, -0.0, float("nan"), float("nan"), -0.0]
    edge_cases = materialize(make_claims_df(spark, claim_id=ids, claim_amount=amounts))
    with settings(spark, LARGE_DATA_CONF):
        actual = deduplicate_claims(edge_cases, "claim_amount").collect()
    expected = edge_cases.select("claim_id", "claim_amount").distinct().collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


@pytest.fixture(scope="module")
def amended(spark, claims, tmp_path_factory):
    """Update one provider's claims and delete another's; return the table and its expected rows."""
    folder = str(tmp_path_factory.mktemp("amended"))
    provider = col("provider_id")
    upsert_table = UpsertTable(
        spark, folder, claims.schema, ["claim_id"], live="age > 0"
    )
    age = when(provider == "1", 41).when(provider == "2", 0).otherwise(col("age"))
    updated = claims.distinct().withColumn("age", age)
    upsert_table.upsert(claims.distinct())
    upsert_table.upsert(updated.filter(provider.isin("1", "2")))
    return upsert_table, updated.filter("age > 0")


def test_merge_on_read_does_not_shuffle_unchanged_rows(spark, amended):
    upsert_table, expected = amended
    with (
        settings(spark, LARGE_DATA_CONF),
        stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes,
    ):
        current = upsert_table.read().toArrow()
    assert sum(shuffle_bytes) < 0.3 * TABLE_BYTES
    assert_same_table(current, expected)


# Only a table with one row per category is small enough to broadcast.
TINY_BROADCAST_CONF = LARGE_DATA_CONF | {"spark.sql.autoBroadcastJoinThreshold": "3k"}
TINY_BROADCAST_CONF["spark.sql.adaptive.autoBroadcastJoinThreshold"] = -1


def test_with_signals_does_not_shuffle_normal_claims(spark, claims):
    distinct = materialize(claims.distinct())
    with (
        settings(spark, TINY_BROADCAST_CONF),
        stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes,
    ):
        signals = materialize(with_signals(distinct))
    assert sum(shuffle_bytes) < 0.5 * TABLE_BYTES
    assert_same_table(signals, with_signals(distinct))
    counts = signals.agg(
        *[count_if(col(signal) > 0) for signal in SIGNAL_THRESHOLDS]
    ).first()
    assert counts == (120, 120, 120, 100, 50)


def test_audit_join_does_not_shuffle_unaudited_claims(spark, claims, tmp_path):
    audit_record = audit(1, 1, 0) | {
        "claim_id": claims.first().claim_id,
        "verdict": "clean",
    }
    audits = table(spark, "claim_audits", [audit_record])
    with (
        settings(spark, TINY_BROADCAST_CONF),
        stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes,
    ):
        priorities = predict_audit_priorities(claims, audits, str(tmp_path)).toArrow()
    assert max(shuffle_bytes) < 0.2 * TABLE_BYTES
    assert priorities.num_rows == ROW_COUNT - 1
    assert audit_record["claim_id"] not in priorities["claim_id"].to_pylist()


def test_rebilling_detection_does_not_shuffle_visits_billed_once(spark, claims):
    long_key_claims = materialize(
        claims.distinct().withColumn("provider_id", col("employer_id"))
    )
    rebilled = (
        long_key_claims.orderBy("claim_id")
        .limit(7)
        .withColumn("report_date", lit(day(99)))
    )
    all_claims = materialize(long_key_claims.union(rebilled))
    with (
        settings(spark, LARGE_DATA_CONF),
        stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes,
    ):
        assert len(_first_reports(all_claims).collect()) == 7
    assert sum(shuffle_bytes) < 0.2 * TABLE_BYTES


def test_sparse_key_lookup_shuffles_only_matching_rows(spark, claims, amended):
    (upsert_table, expected), is_requested = amended, col("provider_id").isin(
        "1", "2", "3"
    )
    keys = materialize(claims.filter(is_requested).select("claim_id"))
    with (
        settings(spark, LARGE_DATA_CONF),
        stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes,
    ):
        matched = upsert_table.rows_for(keys).toArrow()
    assert max(shuffle_bytes) < 0.15 * TABLE_BYTES
    assert_same_table(matched, expected.filter(is_requested))


def test_large_table_lookup_matches_null_keys_and_narrower_key_types(spark, tmp_path):
    schema = "id long, own string"
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["id"])
    for version, ids in (("old", "NULL, 1L, 2L"), ("new", "NULL, 3L")):
        upsert_table.upsert(
            spark.sql(f"SELECT explode(array({ids})) AS id, '{version}' AS own")
        )
    with settings(spark, LARGE_DATA_CONF):
        keys = spark.sql(
            "SELECT explode(concat(array(NULL, 1), sequence(3, 99))) AS id"
        )
        matched = upsert_table.rows_for(keys).collect()
        current = upsert_table.read().collect()
    assert len(matched) == 3 and dict(matched) == {None: "new", 1: "old", 3: "new"}
    assert len(current) == 4 and dict(current) == dict(matched) | {2: "old"}


def test_cleaning_deduplicates_without_shuffling_unique_claims(spark, claims, tmp_path):
    tariff = table(spark, "category_costs", [{"diagnosis_category": "Dental"}])
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    with (
        settings(spark, broadcast_conf),
        stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes,
    ):
        scored = clean_and_screen(claims, tariff, str(tmp_path)).read("scored")
    assert sum(shuffle_bytes) < 0.4 * TABLE_BYTES
    raw_flags = score_claims(claims).select(
        "claim_id", col("is_flagged").alias("flagged_before")
    )
    assert_same_table(scored.select(*raw_flags.columns), raw_flags.distinct())


def test_screening_sorts_timestamped_visits_in_multiple_tasks(spark, claims, tmp_path):
    timestamped = claims.withColumn(
        "visit_date", col("visit_date").cast("timestamp_ntz")
    )
    with (
        settings(spark, {"spark.sql.files.minPartitionNum": 1}),
        stage_metric(spark, "inputRecords") as input_records,
        stage_metric(spark, "numTasks") as task_counts,
    ):
        commit = _publish_screening(
            timestamped, timestamped.limit(0), "inbox", str(tmp_path), THRESHOLDS
        )
    assert (
        min(
            tasks
            for rows, tasks in zip(input_records, task_counts)
            if rows >= ROW_COUNT
        )
        > 1
    )
    assert_same_table(commit.read("scored"), score_claims(timestamped))


def test_seeded_shuffle_groups_rows_in_multiple_tasks(spark, claims):
    with (
        settings(spark, {"spark.sql.files.minPartitionNum": 1}),
        stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes,
        stage_metric(spark, "numTasks") as task_counts,
    ):
        ordered = seeded_shuffle(claims, "claim_id", seed=3)
    assert (
        min(
            tasks
            for size, tasks in zip(shuffle_bytes, task_counts)
            if size > 0.5 * TABLE_BYTES
        )
        > 1
    )
    assert_same_table(
        ordered, seeded_shuffle(claims.repartition(3), "claim_id", seed=3)
    )


def test_repeated_matching_does_not_reshuffle_table_grouped_by_join_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = materialize(spark.range(30_000).select(key))
    with settings(spark, LARGE_DATA_CONF), repeated_matching(df, "key") as match:
        assert match(materialize(df.distinct())).count() == 30_000
        with stage_metric(spark, "shuffleWriteRecords") as shuffle_records:
            matched = materialize(match(df.groupBy("key").count()))
    assert sum(shuffle_records) < 21_000
    assert matched.agg(count("*"), F.sum("count")).first() == (
        30_000,
        20_000 + 10_000**2,
    )


def test_provider_sums_are_not_shuffled_once_per_day(spark, claims):
    signed_claims = materialize(
        claims.distinct().withColumns({"sign": lit(1), "step": lit(9)})
    )
    stored_sums = materialize(compute_provider_increments(signed_claims).distinct())
    with stage_metric(spark, "shuffleWriteRecords") as shuffle_records:
        stats = stats_from_sums(
            _provider_sums_by_step(stored_sums, signed_claims, range(30)), "step"
        ).collect()
    assert sum(shuffle_records) < len(stats) == 30 * 50
    assert {(row.step > 9, row.claim_count) for row in stats} == {
        (False, 1),
        (True, 121),
    }


def test_claim_store_initialization_shuffles_claims_once(spark, claims, tmp_path):
    store = ClaimStore(spark, str(tmp_path))
    with (
        settings(spark, LARGE_DATA_CONF),
        stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes,
    ):
        store.initialize(claims)
    assert sum(size > 0.5 * TABLE_BYTES for size in shuffle_bytes) == 1
    assert_same_table(store.claims().drop("last_change_id"), claims.distinct())


def test_inject_spikes_query_deduplicates_without_shuffling_full_rows(
    spark, claims, tmp_path
):
    claims.write.parquet(f"{tmp_path}/claims.parquet")
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    with (
        settings(spark, broadcast_conf),
        stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes,
    ):
        spiked = (
            generating.inject_spikes(spark, str(tmp_path))
            .toArrow()["spiked"]
            .to_pylist()
        )
    assert sum(shuffle_bytes) < 0.2 * TABLE_BYTES
    assert (len(spiked), sum(spiked)) == (ROW_COUNT, 90)
