"""Tests for reading CSV files using per-file headers. All records, valid or not, are synthetic."""

import csv
import itertools

import pytest
from pyspark.sql.functions import spark_partition_id

from claimsieve.cli import main
from claimsieve.jobs.screening import read_snapshot, screen_claim_files
from claimsieve.sources.headers import read_by_header
from tests.support.books import values
from tests.support.session import settings

HEADER = "claim_id,patient_id,provider_id,claim_amount,visit_date,diagnosis_category"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_text_round_trips_with_every_line_ending(spark, inbox):
    tokens = ["", "\n", "\r", "\r\n", '"', ",", " ", "\\", "é😀", "#", "\0", "\ufeff"]
    texts = sorted({"".join(parts) for parts in itertools.product(tokens, repeat=3)})
    single_line = [text for text in texts if not set(text) & set("\r\n")]
    expected = {}
    cases = itertools.product(
        ("\n", "\r\n", "\r"), ("utf-8", "utf-8-sig"), (texts, single_line)
    )
    for file_index, (line_ending, encoding, case_texts) in enumerate(cases):
        with open(
            inbox / f"{file_index}.csv", "w", encoding=encoding, newline=""
        ) as csv_file:
            writer = csv.writer(csv_file, lineterminator=line_ending)
            writer.writerow(HEADER.split(","))
            for row_index, text in enumerate(case_texts):
                writer.writerow(
                    [f"{file_index}-{row_index}", text, "v", 1, "2025-01-01", text]
                )
                expected[f"{file_index}-{row_index}"] = (text or None, text or None)
    actual = read_by_header(spark, str(inbox)).select("claim.*").collect()
    assert {
        row.claim_id: (row.patient_id, row.diagnosis_category) for row in actual
    } == expected


def test_files_of_any_name_and_layout_are_scored_together(spark, inbox, tmp_path):
    (inbox / "a b+.csv").write_text(
        f"{HEADER},reason,a.b\n1,p,v,5,2025-01-01,Eye,late,x\n"
    )
    (inbox / "_b").write_bytes(
        b"\r\n,Visit_Date, claim_amount,diagnosis_category,provider_id,patient_id,claim_id,Reason"
        b"\r\n0,2025-01-02,NaN,Eye,v,p,2,lost\r\n"
    )
    (inbox / ".c").write_text(
        f'{HEADER},is_injected_fraud\n3,p,v,7,2025-01-03,"E\nye",perhaps\n'
    )
    (inbox / "empty").touch()
    (inbox / "blank").write_text("\n \n")
    main(["screen-files", str(inbox), f"{tmp_path}/out", "--min-claims", "3"])
    scored = read_snapshot(spark, f"{tmp_path}/out")
    assert values(
        scored, "claim_amount", "reason", "`a.b`", "column_1", "flagged_frequency"
    ) == [
        (5.0, "late", "x", None, True),
        (None, "lost", None, "0", True),
        (7.0, None, None, None, True),
    ]


def test_large_file_is_split_across_partitions(spark, inbox):
    records = [f'{number},p,v,1,2025-01-01,"Ear, ""Nose"""' for number in range(900)]
    (inbox / "large.csv").write_bytes("\r\n".join([HEADER, *records]).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        parsed = read_by_header(spark, f"{inbox}/large.csv")
        rows = parsed.select("claim.claim_id", "reason", spark_partition_id()).collect()
    ids, reasons, partition_ids = zip(*rows)
    assert sorted(map(int, ids)) == list(range(900)) and set(reasons) == {None}
    assert len(set(partition_ids)) > 3


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        (HEADER.replace("visit_date", "day"), "bad.csv lacks visit_date"),
        (f"{HEADER},Claim_ID", "bad.csv repeats claim_id"),
        (f'{HEADER},"two\nlines"', "bad.csv is no complete header"),
    ],
)
def test_invalid_header_raises_error_with_file_name(spark, inbox, header, complaint):
    (inbox / "good.csv").write_text(f"{HEADER}\n")
    (inbox / "bad.csv").write_text(f"{header}\n")
    with pytest.raises(ValueError, match=complaint):
        read_by_header(spark, str(inbox))


def test_malformed_records_are_quarantined_and_never_empty_the_snapshot(
    spark, inbox, tmp_path
):
    malformed = [
        "2,p,v,much,2025-01-01,Eye",
        "3,p,v,1,2025-02-30,Eye",
        "4,p",
        "5,p,v,1,,Eye,more",
    ]
    (inbox / "a.csv").write_text(
        "\n".join([HEADER, "1,p,v,1,2025-01-01,Eye", *malformed])
    )
    rejects = screen_claim_files(spark, str(inbox), f"{tmp_path}/out").read("rejects")
    reasons = ["claim_amount", "visit_date", "field_count", "field_count"]
    assert values(rejects, "record", "reason", by="record") == list(
        zip(malformed, reasons)
    )

    for content in ("\n".join([HEADER, *malformed]), ""):
        (inbox / "a.csv").write_text(content)
        with pytest.raises(ValueError, match="is unchanged"):
            screen_claim_files(spark, str(inbox), f"{tmp_path}/out")
    assert values(read_snapshot(spark, f"{tmp_path}/out"), "claim_id") == ["1"]
