"""Test the correctness of streaming state tables and the I/O cost of small batches."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string, lit

from claimsieve.operators import clustering
from claimsieve.sources.tables import literal_table
from claimsieve.sources.upserts import SumTable, UpsertTable
from claimsieve.sources.workspace import materialize
from claimsieve.streaming import price_tree
from claimsieve.streaming.file_load import load_new_files
from claimsieve.streaming.price_tree import PriceTree
from tests.support.plans import NO_BROADCAST_NO_AQE_CONF, sum_operator_metric
from tests.support.session import settings

CATEGORY = "diagnosis_category"
PROBABILITIES = {"least": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "most": 1.0}


def make_amount_counts(spark, rows):
    return spark.createDataFrame(
        rows, f"{CATEGORY} string, claim_amount double, claims long"
    )


@pytest.mark.parametrize("few_claims", [0, 4096])
def test_quantiles_are_exact_after_inserts_and_deletes(
    spark, tmp_path, monkeypatch, few_claims
):
    monkeypatch.setattr(price_tree, "_FEW_CLAIMS", few_claims)
    rng, tree, live_rows = (
        random.Random(few_claims),
        PriceTree(spark, str(tmp_path)),
        [],
    )
    samplers = {
        "round": lambda: 1_000.0 * rng.randint(50, 90),
        "close": lambda: 1 + rng.randrange(9) * 2**-52,
        "wide": lambda: rng.choice([-1, 0, 1]) * 10.0 ** rng.randint(-320, 300),
        "flat": lambda: 75_000.0,
    }
    categories = materialize(
        literal_table(spark, [[name] for name in [*samplers, "gone"]], CATEGORY)
    )
    for version in range(3):
        deleted = [
            live_rows.pop(rng.randrange(len(live_rows)))
            for _ in range(len(live_rows) // 2)
        ]
        inserted = [
            (name, samplers[name]())
            for name in samplers
            for _ in range(rng.randint(1, 60))
        ]
        live_rows += inserted
        changes = [(*row, 1) for row in inserted] + [(*row, -1) for row in deleted]
        changes += [
            ("gone", 5.0, (2, -1, -1)[version]),
            (None, 1.0, 1),
            ("flat", np.nan, 1),
        ]
        tree.add(make_amount_counts(spark, changes), version)
        quantiles = tree.quantiles(categories, PROBABILITIES, version + 1)
        actual = {row[0]: row[2:] for row in quantiles.collect()}
        assert actual.pop("gone", None) == ((5.0,) * 5 if version < 2 else None)
        for name in samplers:
            amounts = [amount for category, amount in live_rows if category == name]
            expected = np.quantile(amounts, list(PROBABILITIES.values()))
            assert actual[name] == pytest.approx(expected, rel=3e-16, abs=0)


def test_single_row_batch_does_not_rescan_category_prices(spark, tmp_path, monkeypatch):
    tree = PriceTree(spark, str(tmp_path))
    reads = []
    original_rows_in = SumTable.rows_in
    prices = spark.range(200_000).selectExpr(
        f"'a' AS {CATEGORY}", "1e5 + id AS claim_amount"
    )
    tree.add(prices.withColumn("claims", lit(1)), 0)
    tree.add(make_amount_counts(spark, [("a", 9e9, 1)]), 1)
    written_files = tmp_path.glob("0000000001-*/*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in written_files) == 4

    def spy_rows_in(*args):
        reads.append(original_rows_in(*args))
        return reads[-1]

    monkeypatch.setattr(SumTable, "rows_in", spy_rows_in)
    category = materialize(prices.select(CATEGORY).distinct())
    quartiles = tree.quantiles(category, {"q1": 0.25, "q3": 0.75}, 2)
    assert quartiles.collect() == [("a", 200_001, 15e4, 25e4)]
    assert sum(df.count() for df in reads) < 2 * 4096 + 100
    price_range = category.withColumns({"low": lit(2e5), "high": lit(2e5 + 2)})
    assert sorted(tree.prices_around(price_range, 2).collect()) == [
        ("a", 2e5 + n) for n in range(3)
    ]
    with pytest.raises(ValueError, match="missing"):
        tree.add(make_amount_counts(spark, []), 5)


def test_repeated_single_row_upserts_do_not_rewrite_table(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id long, value long", ["id"], live="value >= 0"
    )
    table.upsert(spark.range(1_000).withColumn("value", col("id")))
    expected = {key: key for key in range(1_000)}
    for version in range(1, 42):
        key, value = version % 30, -1 if version % 3 == 0 else 5_000 + version
        table.upsert(
            spark.range(key, key + 1, 1, 1).withColumn("value", lit(value).cast("long"))
        )
        expected[key] = value
    live_rows = sorted((key, value) for key, value in expected.items() if value >= 0)
    assert sorted(table.read().collect()) == live_rows
    assert [path.parent.name[:10] for path in tmp_path.glob("*/rows")] == ["0000000000"]
    assert len({file.split("/")[-3] for file in table.read().inputFiles()}) == 3
    assert dict(table.read(before=21).collect())[20] == 5_020
    with pytest.raises(FileNotFoundError):
        table.read(before=20)


def test_table_is_rewritten_when_updates_reach_compaction_threshold(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id long", ["id"], merge_every=1)
    for start, stop in ((0, 100), (100, 104), (104, 108), (108, 112)):
        table.upsert(spark.range(start, stop))
    parts = [path.name for path in sorted(tmp_path.glob("*/[a-z]*"))]
    assert parts == ["rows", "merged", "rows"] and table.read().count() == 112


@pytest.mark.parametrize("most_collected", [8192, 50])
def test_bulk_recent_key_lookup_uses_data_skipping(
    spark, tmp_path, monkeypatch, most_collected
):
    monkeypatch.setattr(clustering, "_MOST_COLLECTED", most_collected)
    table = UpsertTable(spark, str(tmp_path), "claim_id string", ["claim_id"])
    claim_id = format_string("CLM%06d", "id").alias("claim_id")
    lookup_ids = spark.range(997_000, 1_002_000).union(spark.range(800_000, 800_001))
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        table.upsert(spark.range(702_000, 1_002_000).select(claim_id))
        matched_df = table.rows_for(lookup_ids.select(claim_id))
        assert len(matched_df.collect()) == 5_001
    assert sum_operator_metric(matched_df, "numOutputRows", "Scan") < 0.1 * 300_000


def test_load_without_new_files_collects_no_rows_to_driver(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "inbox").mkdir()
    for index in range(5):
        (tmp_path / "inbox" / f"{index}:00.csv").write_text(f"C{index},,,,,,,7,,,")
    load_new_files(spark, f"{tmp_path}/inbox", f"{tmp_path}/job", load_bytes=30)
    assert len(list(tmp_path.glob("job/loads/*"))) == 2
    dataframe_cls = type(spark.range(1))
    collected_rows = []
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    monkeypatch.setattr(dataframe_cls, "toLocalIterator", spy_collect)
    load_new_files(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    assert collected_rows == []
