"""Tests for CSV ingestion and export, commits, upsert tables and the shared workspace."""

import itertools
import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from claimsieve import score_claims
from claimsieve.jobs.screening import (
    read_snapshot,
    screen_claim_files,
    screen_deliveries,
)
from claimsieve.schema import CLAIM_COLUMNS, LABEL
from claimsieve.sources import deliveries, workspace
from claimsieve.sources.claim_store import ClaimStore
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.exports import export_claims, read_claims_csv
from claimsieve.sources.tables import literal_table
from claimsieve.sources.upserts import UpsertTable
from tests.support.books import change, make_claims_df, day, table, values
from tests.support.comparison import assert_same_table
from tests.support.session import settings

HEADER = ",".join(CLAIM_COLUMNS)

# A valid synthetic record. The tests below deliberately corrupt copies of it.
RECORD = 'CLM1,PAT1,EMP1,PROV1,41,F,"Ear, Nose",12000000.0,2025-01-01,2025-01-04,False'


def test_read_deliveries_parses_lines_into_typed_rows(spark, tmp_path):
    (tmp_path / "from windows.csv").write_bytes(
        f"\ufeff{HEADER}\r\n{RECORD}\r\n\r\n".encode()
    )
    expected = (
        "CLM1",
        "PAT1",
        "EMP1",
        "PROV1",
        41,
        "F",
        "Ear, Nose",
        12e6,
        day(0),
        day(3),
        False,
    )
    claims = deliveries.read_deliveries(spark, str(tmp_path))
    assert claims.collect() == [("from windows.csv", *expected)]


def test_reads_files_with_special_names_and_skips_marker_files(spark, tmp_path):
    input_dir = tmp_path / "in [box]"
    input_dir.mkdir()
    file_names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "_d=1.csv",
        "_metadata.csv",
        "_E [1] 5%+*.csv",
    ]
    file_names += ["claims 2025-01-01T10:00.csv", "_at 10:00.csv", "é 5%+.csv"]
    for name in [*file_names, "_SUCCESS", "f.csv._COPYING_"]:
        (input_dir / name).write_text(RECORD)
    claims = deliveries.read_deliveries(spark, str(input_dir))
    assert values(claims, "file_name", by="file_name") == sorted(file_names)
    for name in ("_b.csv", "claims 2025-01-01T10:00.csv"):
        assert deliveries.read_deliveries(spark, str(input_dir / name)).count() == 1
    snapshot = screen_deliveries(spark, str(input_dir), f"{tmp_path}/out")
    assert snapshot.read("scored").count() == len(file_names)


@pytest.fixture
def ordinary_file(tmp_path):
    """Write a CSV with no claim ID or label, reordered columns, an extra column and CRLFs."""
    header = "visit_date,note,claim_amount,provider_id,patient_id,diagnosis_category"
    lines = [f'2025-01-01,"a, b",{100 + n % 7},P,{n},Dental' for n in range(1, 500)]
    path = tmp_path / "_claims.csv"
    path.write_bytes(
        "\r\n".join([header, "2025-01-01,,9000,P,0,Dental", *lines, ""]).encode()
    )
    return str(path)


def test_csv_is_read_by_header_across_multiple_partitions(spark, ordinary_file):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        claims = read_claims_csv(spark, ordinary_file)
        assert claims.select(spark_partition_id()).distinct().count() > 3
        counts = (
            score_claims(claims)
            .groupBy("note", "diagnosis_category", "is_flagged")
            .count()
        )
        assert set(counts.collect()) == {
            (None, "Dental", True, 1),
            ("a, b", "Dental", False, 499),
        }


def test_screening_uses_header_and_keeps_snapshot_if_all_rows_rejected(
    spark, ordinary_file, tmp_path
):
    output_dir = f"{tmp_path}/out"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        snapshot = screen_claim_files(spark, ordinary_file, output_dir)
    assert snapshot.read("rejects").isEmpty()
    with pytest.raises(ValueError, match="'field_count': 501"):
        screen_deliveries(spark, ordinary_file, output_dir)
    flags = values(read_snapshot(spark, output_dir), "is_flagged", by="patient_id")
    assert flags == [True] + [False] * 499


def test_malformed_lines_report_first_error_without_affecting_other_lines(
    spark, tmp_path
):
    reasons = {
        RECORD.replace('Nose"', "Nose"): "field_count",
        RECORD + ",": "field_count",
        " ": "field_count",
        "," * 30_000: "field_count",
        RECORD.replace("CLM1", '""').replace("41", "x"): "claim_id",
        RECORD.replace("41", "41.0").replace("False", "no"): "age",
        RECORD.replace("12000000.0", "1e999"): "claim_amount",
        RECORD.replace("12000000.0", "nan"): "claim_amount",
        RECORD.replace("2025-01-01", "2025-02-30"): "visit_date",
        RECORD.replace("2025-01-04", "2025-01-04 10:00"): "report_date",
        RECORD.replace("False", "0"): LABEL,
    }
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *reasons, HEADER, "", RECORD]))
    parsed = deliveries.parse_lines(deliveries.read_lines(spark, str(tmp_path)))
    assert sorted(deliveries.filter_rejected(parsed).collect()) == sorted(
        ("a.csv", line, reason) for line, reason in reasons.items()
    )
    assert deliveries.filter_accepted(parsed).count() == 1


def test_parser_preserves_arbitrary_text_in_well_formed_lines(spark):
    rng = random.Random(1)
    characters = "a ,\"\\\r\t\x00#'é\uffff\ufeff\u2028"
    texts = ["".join(rng.choices(characters, k=rng.randrange(5))) for _ in range(3_000)]
    texts.append('",' * 100_000)

    def make_line(line_id, text):
        if "," in text or '"' in text or line_id % 2:
            text = '"' + text.replace('"', '""') + '"'
        return {"line_id": line_id, "raw_line": RECORD.replace('"Ear, Nose"', text)}

    lines = table(
        spark, "claim_csv_lines", itertools.starmap(make_line, enumerate(texts))
    )
    claims = deliveries.filter_accepted(deliveries.parse_lines(lines))
    assert values(claims, "diagnosis_category", by="line_id") == [
        text or None for text in texts
    ]


def test_export_round_trips_text(spark, tmp_path):
    texts = [
        " padded ",
        "a,b",
        '"',
        '""',
        'say "ah"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
    ]
    texts += [
        "\r",
        "\t",
        " ",
        "#note",
        "null",
        "運動 😀",
        "\ufeffx",
        "\x00x",
        "x" * 50_000,
        HEADER,
    ]
    claims = make_claims_df(spark, claim_id=texts, diagnosis_category=texts)
    export_claims(claims, str(tmp_path))
    assert_same_table(read_claims_csv(spark, str(tmp_path)), claims)


def test_export_round_trips_nul_characters_including_in_quoted_fields(spark, tmp_path):
    texts = ["\0", '\0"', '"\0"', "a,\0\0b", '\0\n"']
    export_claims(make_claims_df(spark, diagnosis_category=texts), str(tmp_path))
    assert values(read_claims_csv(spark, str(tmp_path)), "diagnosis_category") == texts


def test_export_preserves_amount_precision(spark, tmp_path):
    amounts = [
        0.1 + 0.2,
        1e-9,
        5e-324,
        9_999_999.999999998,
        1e7,
        -12_345_678.123456789,
        2.0**80,
    ]
    amounts += [1e22, 1e27, 1.7e308]
    export_claims(make_claims_df(spark, claim_amount=amounts), str(tmp_path))
    assert values(read_claims_csv(spark, str(tmp_path)), "claim_amount") == amounts


def test_export_uses_decimal_notation_and_empty_fields_for_missing_values(
    spark, tmp_path
):
    claims = make_claims_df(spark, claim_amount=[12e6, math.nan], gender=["", None])
    export_claims(claims.coalesce(1), str(tmp_path))
    assert next(tmp_path.rglob("*.csv")).read_text().splitlines() == [
        HEADER,
        "CLM000001,PAT00001,EMP001,PROV001,40,,Dental,12000000.0,2025-01-01,2025-01-04,false",
        "CLM000002,PAT00002,EMP001,PROV001,40,,Dental,,2025-01-01,2025-01-04,false",
    ]


def test_export_overwrites_previous_export_and_keeps_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    export_claims(make_claims_df(spark, age=[1, 2, 3]), str(tmp_path))
    export_claims(make_claims_df(spark, age=[4]), str(tmp_path))
    assert values(read_claims_csv(spark, str(tmp_path)), "age") == [4]
    assert len(list(tmp_path.rglob("*.csv"))) == 1
    assert (tmp_path / "notes.txt").exists()


def test_read_claims_csv_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{HEADER.replace('patient_id', 'member')}\n{RECORD}\n"
    )
    with pytest.raises(ValueError, match="lacks patient_id"):
        read_claims_csv(spark, str(tmp_path))
    (tmp_path / "b.csv").write_text(f"{HEADER}\n{RECORD}\n")
    with pytest.raises(Exception, match="a.csv"):
        read_claims_csv(spark, str(tmp_path)).collect()


def test_failed_commit_is_not_visible_to_readers(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.latest()
    folder.commit({"rows": spark.range(2)})
    failing_df = spark.range(1).select(
        raise_error(lit("stopped")).cast("long").alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        folder.commit({"rows": spark.range(5), "other": failing_df})
    assert folder.latest().read("rows").count() == 2

    folder.commit({"rows": spark.range(3)})
    assert folder.latest().read("rows").count() == 3
    assert folder.read_all("rows", "id long").count() == 5


def test_replace_retains_previous_snapshot_and_snapshots_from_earlier_runs(
    spark, tmp_path
):
    earlier_run_dir = tmp_path / f"{0:010d}-{'a' * 32}"
    earlier_run_dir.mkdir()
    (earlier_run_dir / "_COMMITTED").touch()
    folder = CommitFolder(spark, str(tmp_path))
    for _ in range(4):
        folder.replace({"rows": spark.range(1)})
    assert [commit.number for commit in folder.commits()] == [0, 3, 4]


def test_replayed_commit_is_idempotent(spark, tmp_path):
    for _ in range(2):
        CommitFolder(spark, str(tmp_path)).commit({"rows": spark.range(2)}, number=7)
    assert CommitFolder(spark, str(tmp_path)).read_all("rows", "id long").count() == 2


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    target = UpsertTable(
        spark, str(tmp_path), "key string, value int", ["key"], merge_every=3
    )
    versions = [{}]
    for value, keys in enumerate(["abc", ["a", None], ["d", None], "b", ["e", None]]):
        target.upsert(
            literal_table(spark, [(key, value) for key in keys], "key", "value")
        )
        versions.append(versions[-1] | dict.fromkeys(keys, value))
    for version, expected in enumerate(versions):
        rows = target.read(version).collect()
        assert (dict(rows), len(rows)) == (expected, len(expected))

    for _ in range(2):
        target.upsert(literal_table(spark, [("a", 9)], "key", "value"))
    assert dict(target.read().collect()) == versions[-1] | {"a": 9}
    with pytest.raises(FileNotFoundError, match="no longer stored"):
        target.read(before=2)


def test_merge_keeps_latest_change_regardless_of_batch_order(spark, tmp_path):
    batches = [
        [
            change(1, 10, "amend", 1, age=11),
            change(2, 10, "void", 2),
            change(3, 10, "new", 4),
        ],
        [
            change(4, 10, "amend", 1, age=None),
            change(5, 5, "amend", 2),
            change(6, 5, "void", 3),
        ],
        [
            change(7, 9, "void", 1),
            change(8, 6, "amend", 3, age=33),
            change(9, 0, "void", 9),
        ],
    ]

    def merge_batches(order):
        store = ClaimStore(spark, str(tmp_path / "".join(map(str, order))))
        store.initialize(make_claims_df(spark, **{LABEL: [True, False, True]}))
        for batch_index in order:
            store.merge(table(spark, "claim_changes", batches[batch_index]))
        return values(store.claims(), "claim_id", "age", LABEL, "last_change_id")

    orders = [*itertools.permutations(range(3)), (0, 1, 2, 0)]
    results = workspace.run_concurrently(
        spark, *[lambda o=order: merge_batches(o) for order in orders]
    )
    expected = [
        ("CLM000001", None, True, 4),
        ("CLM000003", 33, True, 8),
        ("CLM000004", 40, None, 3),
    ]
    assert results == [expected] * len(orders)


@pytest.mark.parametrize(
    ("limit", "fits"), [("10485760b", True), ("1MB", True), ("1k", False), (-1, False)]
)
def test_fits_broadcast_respects_session_threshold(spark, tmp_path, limit, fits):
    df = workspace.store(spark.range(10_000), str(tmp_path / "a folder"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert workspace.fits_broadcast(df) == fits


def test_dataframe_without_files_fits_broadcast_only_if_known_to_be_small(spark):
    assert workspace.fits_broadcast(spark.range(10))
    assert not workspace.fits_broadcast(spark.range(10**10))
    assert not workspace.fits_broadcast(spark.createDataFrame([(1,)], "id long"))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(
            workspace.materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")
        )

    unscoped_file = write_scratch_file()
    with workspace.scratch_scope(spark):
        [scoped_file] = workspace.run_concurrently(spark, write_scratch_file)
        assert scoped_file.is_relative_to(
            workspace.shared_folder(spark).removeprefix("file:")
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert workspace.shared_folder(session) == "hdfs:///work"
