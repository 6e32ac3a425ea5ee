"""Tests for streaming jobs with late, duplicate and out-of-order rows, and crash recovery."""

import math
import random
import uuid
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimsieve import Baseline, score_claims
from claimsieve.reports.worklist import flagged_claims
from claimsieve.schema import CLAIM_COLUMNS
from claimsieve.sources.claim_store import ClaimStore
from claimsieve.sources.folders import OwnedFolder
from claimsieve.streaming import (
    adaptive,
    audit_matches,
    burst_alerts,
    current_claims,
    intake,
)
from claimsieve.streaming.file_load import (
    load_new_files,
    read_ledger,
    read_loaded_claims,
    start_file_load,
)
from claimsieve.streaming.runner import read_feed
from claimsieve.streaming.scoring import read_verdicts, start_scoring
from tests.support.books import (
    arrow_table,
    audit,
    change,
    claim,
    make_claims_df,
    day,
    table,
    values,
)
from tests.support.comparison import assert_same_table
from tests.support.session import settings

MINUTES_PER_DAY = 24 * 60


class Feed:
    """A streaming file source backed by a landing directory for one table."""

    def __init__(self, spark, tmp_path, table_name):
        self.folder = tmp_path / table_name
        self.table = table_name
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), table_name)

    def deliver(self, *records):
        staging_file = self.folder / ".unfinished"
        pq.write_table(arrow_table(self.table, records), staging_file)
        staging_file.rename(self.folder / f"{uuid.uuid4()}.parquet")


@pytest.fixture
def changes(spark, tmp_path):
    return Feed(spark, tmp_path, "claim_changes")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@contextmanager
def stopping(after_commit):
    """Inject a job failure just before or just after a commit becomes visible."""
    original_touch = OwnedFolder.touch

    def inject_failure(self, name):
        if after_commit:
            original_touch(self, name)
        raise RuntimeError("stopped")

    expected_failure = pytest.raises(StreamingQueryException, match="stopped")
    with pytest.MonkeyPatch.context() as patch, expected_failure:
        patch.setattr(OwnedFolder, "touch", inject_failure)
        yield


def run_with_restarts(start_query):
    for after_commit in (False, True):
        with stopping(after_commit):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_files_and_claims_are_loaded_exactly_once(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_csv(file_name, *amounts_by_id):
        lines = [f"{claim_id},,,,,,,{amount},,," for claim_id, amount in amounts_by_id]
        (input_dir / file_name).write_text("\n".join([",".join(CLAIM_COLUMNS), *lines]))

    def start_query():
        return start_file_load(spark, str(input_dir), folder)

    write_csv("b.csv", ("A", 9), ("B", 2), ("B", 7), ("C", "unreadable"))
    write_csv("a.csv", ("A", 1))
    start_query().awaitTermination()
    write_csv("c.csv", ("B", 8), ("C", 3), ("D", "NaN"))
    write_csv("d [1] {a,b}*.csv")
    write_csv("_e.csv", ("E", 5))
    write_csv(".f.csv", ("F", 6))
    run_with_restarts(start_query)
    start_query().awaitTermination()
    (input_dir / "no bytes.csv").touch()
    start_query().awaitTermination()

    assert sorted(read_ledger(spark, folder).collect()) == [
        (".f.csv", 1, 0, 1, 6.0),
        ("_e.csv", 1, 0, 1, 5.0),
        ("a.csv", 1, 0, 1, 1.0),
        ("b.csv", 3, 1, 1, 2.0),
        ("c.csv", 3, 0, 2, 3.0),
        ("d [1] {a,b}*.csv", 0, 0, 0, 0.0),
        ("no bytes.csv", 0, 0, 0, 0.0),
    ]
    assert values(read_loaded_claims(spark, folder), "claim_id") == list("ABCDEF")


def test_file_backlog_is_loaded_in_bounded_batches(spark, tmp_path, folder):
    for n in range(3):
        (tmp_path / f"{n}.csv").write_text(f"A,,,,,,,{n},,,\nB{n},,,,,,,7,,,")
    load_new_files(spark, str(tmp_path), folder, load_files=2)
    assert len(list(Path(folder, "loads").iterdir())) == 2
    assert values(read_loaded_claims(spark, folder), "claim_amount") == [0, 7, 7, 7]


def test_deduplication_keeps_first_line_across_file_splits(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "large.csv").write_text(
        "\n".join(f"C{n // 700},,,,,,,{n},,," for n in range(2_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        start_file_load(spark, str(input_dir), folder).awaitTermination()
    assert values(read_loaded_claims(spark, folder), "claim_amount") == [0, 700, 1_400]


def test_each_change_is_scored_exactly_once(spark, changes, folder):
    baseline = Baseline.fit(make_claims_df(spark, claim_amount=[10, 20, 30, 40, 50]))
    outlier = change(1, 99_999, "new", 1, claim_amount=71)
    changes.deliver(outlier, outlier, change(2, 0, "void", 2))
    start_scoring(changes.stream, baseline, folder).awaitTermination()
    changes.deliver(outlier, change(3, 0, "amend", 1, claim_amount=70))
    run_with_restarts(lambda: start_scoring(changes.stream, baseline, folder))
    verdicts = values(
        read_verdicts(spark, folder), "change_id", "is_flagged", by="change_id"
    )
    assert verdicts == [(1, True), (3, False)]


def test_running_stream_deduplicates_before_shuffle(spark, changes, folder, capsys):
    baseline = Baseline.fit(make_claims_df(spark, claim_amount=[10]))
    query = start_scoring(changes.stream, baseline, folder, every="0 seconds")
    try:
        for change_id in (1, 2, 1):
            changes.deliver(
                *[change(change_id, 0, "new", 1, claim_amount=math.nan)] * 1_000
            )
            query.processAllAvailable()
        query.explain()
    finally:
        query.stop()
    assert "partial_min" in capsys.readouterr().out.rpartition("Exchange")[2]
    assert values(read_verdicts(spark, folder), "change_id", by="change_id") == [1, 2]


def test_adaptive_bounds_track_price_increase_without_rescoring(spark, changes, folder):
    history = make_claims_df(spark, claim_amount=[100 + n % 20 for n in range(200)])

    def start_query():
        return adaptive.start_adaptive_scoring(changes.stream, history, folder)

    def make_insert(change_id, amount):
        fields = {"claim_amount": amount, "visit_date": date(2026, 6, 20)}
        return change(
            change_id, change_id // 40 * MINUTES_PER_DAY, "new", change_id, **fields
        )

    changes.deliver(*[make_insert(n, 200 + n % 20) for n in range(40)])
    start_query().awaitTermination()
    changes.deliver(make_insert(0, 200), change(99, 0, "void", 1))
    start_query().awaitTermination()
    changes.deliver(
        make_insert(0, 200),
        make_insert(40, 210),
        make_insert(41, 110),
        make_insert(42, 900),
    )
    run_with_restarts(start_query)
    flags = values(read_verdicts(spark, folder), "flagged_amount", by="change_id")
    assert flags == [True] * 40 + [False, True, True]


def test_adaptive_scoring_flags_overbilling_provider_and_excludes_voided_claim(
    spark, changes, folder
):
    history = make_claims_df(
        spark, provider_id="abcdefghij", claim_amount=range(100, 110)
    )
    changes.deliver(
        change(0, 0, "new", 50, provider_id="a", claim_amount=50_000),
        change(1, MINUTES_PER_DAY, "new", 51, provider_id="a", claim_amount=100),
        change(2, MINUTES_PER_DAY, "void", 50),
        change(3, 2 * MINUTES_PER_DAY, "new", 52, provider_id="a", claim_amount=100),
    )
    adaptive.start_adaptive_scoring(changes.stream, history, folder).awaitTermination()
    verdicts = read_verdicts(spark, folder).orderBy("change_id").collect()
    assert [verdict.flagged_provider for verdict in verdicts] == [False, True, False]
    assert verdicts[2].provider_z_score == pytest.approx(verdicts[0].provider_z_score)


def random_claim_fields(rng):
    return {
        "patient_id": rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"]),
        "provider_id": rng.choice([None, *"abcdefghijklmnop"]),
        "diagnosis_category": rng.choice([None, "Dental", "Dental", "Eyes"]),
        "claim_amount": rng.choice(
            [None, math.nan, *[round(rng.lognormvariate(5, 1))] * 9]
        ),
        "visit_date": day(rng.choice([None, *range(150)])),
    }


def random_history(spark):
    """Return initial claims and three overlapping batches of change events.

    Some events arrive late, and the batch boundaries fall partway through a day.
    """
    rng = random.Random(0)
    initial_claims = table(
        spark, "claims", [claim(n, **random_claim_fields(rng)) for n in range(150)]
    )
    events = [
        change(
            n,
            n * 60 - rng.choice([0, 0, 0, MINUTES_PER_DAY]),
            change_type,
            rng.randrange(170),
            **random_claim_fields(rng),
        )
        for n, change_type in enumerate(rng.choices(["new", "amend", "void"], k=120))
    ]
    return initial_claims, [events[:50], events[50:55], events[45:]]


def test_adaptive_verdicts_do_not_depend_on_batch_boundaries(spark, changes, tmp_path):
    history, batches = random_history(spark)

    def run_scoring(output_dir):
        adaptive.start_adaptive_scoring(
            changes.stream, history, output_dir
        ).awaitTermination()
        return read_verdicts(spark, output_dir)

    for batch in batches:
        changes.deliver(*batch)
        incremental_verdicts = run_scoring(f"{tmp_path}/several")
    assert_same_table(run_scoring(f"{tmp_path}/one"), incremental_verdicts)
    assert incremental_verdicts.select("upper_bound").distinct().count() > 5


def test_late_claims_create_and_update_burst_alerts(spark, tmp_path, folder):
    claims = Feed(spark, tmp_path, "claims")

    def start_query():
        return burst_alerts.start_burst_alerts(claims.stream, folder)

    def make_visits(patient, *offsets):
        return [
            claim(d, claim_id=f"{patient}{d}", patient_id=patient, visit_date=day(d))
            for d in offsets
        ]

    claims.deliver(
        *make_visits("a", 10, 10, 20, 40, 500), *make_visits("b", 1, 2, 3, 4)
    )
    claims.deliver(*make_visits(None, 1, 2, 3, 4))
    start_query().awaitTermination()
    assert burst_alerts.read_burst_alerts(spark, folder).collect() == [("b", day(4), 4)]
    claims.deliver(*make_visits("a", 20, 30), *make_visits("b", 0))
    run_with_restarts(start_query)
    alerts = burst_alerts.read_burst_alerts(spark, folder)
    assert sorted(alerts.collect()) == [("a", day(40), 4), ("b", day(3), 5)]


def test_late_change_updates_earlier_windows(spark, changes, folder):
    def start_query():
        return intake.start_intake_windows(changes.stream, folder, window_days=2)

    first_change = change(1, 24 * 60 - 1, "new", 1, claim_amount=5)
    changes.deliver(first_change, change(2, 20 * 24 * 60, "void", 2))
    start_query().awaitTermination()
    changes.deliver(first_change, change(3, 24 * 60, "new", 3, claim_amount=7))
    run_with_restarts(start_query)
    assert intake.read_intake_windows(spark, folder).orderBy(
        "window_start"
    ).collect() == [
        (date(2026, 6, 30), "EMP001", 1, 1, 0, 5.0),
        (date(2026, 7, 1), "EMP001", 2, 2, 0, 12.0),
        (date(2026, 7, 2), "EMP001", 1, 1, 0, 7.0),
        (date(2026, 7, 20), None, 1, 0, 1, 0.0),
        (date(2026, 7, 21), None, 1, 0, 1, 0.0),
    ]


def test_audits_match_claims_regardless_of_arrival_order(spark, tmp_path, folder):
    claims = Feed(spark, tmp_path, "claims")
    audits = Feed(spark, tmp_path, "claim_audits")

    def start_query():
        return audit_matches.start_audit_matching(claims.stream, audits.stream, folder)

    claims.deliver(claim(1), claim(1), claim(3, report_date=None))
    audits.deliver(
        audit(1, 1, 3), audit(2, 2, 93), audit(3, 2, 94), audit(4, 3, 5), audit(5, 9, 5)
    )
    start_query().awaitTermination()
    claims.deliver(claim(1), claim(2))
    audits.deliver(audit(6, 1, 2), audit(7, 1, 10), audit(8, 3, 500))
    run_with_restarts(start_query)
    assert values(audit_matches.read_waiting_audits(spark, folder), "audit_id") == [5]
    matches = audit_matches.read_audit_matches(spark, folder)
    assert values(matches, "audit_id", "days_to_audit", by="audit_id") == [
        (1, 0),
        (2, 90),
        (7, 7),
    ]


def test_superseded_claims_are_fully_retracted_from_provider_scores(
    spark, changes, folder
):
    initial_claims = make_claims_df(
        spark, provider_id="aabc", claim_amount=[0.1, 1e18, 5, 7]
    )

    def start_query():
        return current_claims.start_provider_scores(
            changes.stream, initial_claims, folder
        )

    changes.deliver(change(1, 9, "amend", 2, provider_id="d", claim_amount=None))
    start_query().awaitTermination()
    changes.deliver(change(2, 1, "amend", 2, provider_id="e"), change(3, 1, "void", 3))
    run_with_restarts(start_query)
    scores = current_claims.read_provider_scores(spark, folder).collect()
    assert sorted(row[:3] for row in scores) == [
        ("a", 0.1, 1),
        ("c", 7.0, 1),
        ("d", None, 0),
    ]


def test_iqr_bounds_reflect_amendments_and_drop_categories_without_amounts(
    spark, changes, folder
):
    initial_claims = make_claims_df(
        spark, diagnosis_category="aaaab", claim_amount=[1, 2, 3, 1e18, 7]
    )

    def start_query():
        return current_claims.start_category_fences(
            changes.stream, initial_claims, folder
        )

    start_query().awaitTermination()
    changes.deliver(
        change(1, 0, "amend", 4, diagnosis_category="a", claim_amount=4),
        change(2, 0, "void", 5),
        change(3, 0, "new", 6, diagnosis_category="c", claim_amount=math.nan),
    )
    run_with_restarts(start_query)
    bounds = current_claims.read_category_fences(spark, folder)
    assert bounds.collect() == [("a", 4, 1.75, 3.25, -0.5, 5.5)]


def test_streaming_worklist_matches_batch_scoring_after_each_micro_batch(
    spark, changes, folder
):
    initial_claims, batches = random_history(spark)
    for batch in batches:
        changes.deliver(*batch)
        current_claims.start_worklist(
            changes.stream, initial_claims, folder
        ).awaitTermination()
        expected = flagged_claims(
            score_claims(ClaimStore(spark, f"{folder}/claims").claims())
        )
        assert_same_table(current_claims.read_worklist(spark, folder), expected)


def test_single_row_batch_avoids_full_scan_and_rewrite(
    spark, changes, folder, monkeypatch
):
    initial_claims = make_claims_df(
        spark, claim_amount=[100 + n % 50 for n in range(2_000)]
    )
    current_claims.start_worklist(
        changes.stream, initial_claims, folder
    ).awaitTermination()
    existing_files = set(Path(folder).rglob("*.parquet"))
    monkeypatch.delattr(ClaimStore, "claims")
    changes.deliver(change(1, 0, "amend", 7, claim_amount=9_000))
    current_claims.start_worklist(
        changes.stream, initial_claims, folder
    ).awaitTermination()
    assert values(current_claims.read_worklist(spark, folder), "claim_id") == [
        "CLM000007"
    ]
    new_files = set(Path(folder).rglob("*.parquet")) - existing_files
    price_tree_files = {file for file in new_files if "price_tree" in file.parts}
    assert (
        sum(pq.read_metadata(file).num_rows for file in new_files - price_tree_files)
        < 8
    )
    # The old and new amounts each update a count at four levels of the price tree.
    assert sum(pq.read_metadata(file).num_rows for file in price_tree_files) == 2 * 4


def test_worklist_adds_and_removes_claims_when_related_claim_changes(
    spark, changes, folder
):
    initial_claims = make_claims_df(spark, patient_id="aaaabbb")

    def start_query():
        return current_claims.start_worklist(changes.stream, initial_claims, folder)

    start_query().awaitTermination()
    assert values(current_claims.read_worklist(spark, folder), "patient_id") == list(
        "aaaa"
    )
    changes.deliver(change(1, 0, "amend", 1, patient_id="b"))
    run_with_restarts(start_query)
    assert values(current_claims.read_worklist(spark, folder), "patient_id") == list(
        "bbbb"
    )
