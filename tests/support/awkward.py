"""A small test warehouse covering the data quality issues and skew the tables may contain.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from typing import Any

from claimsieve.schema import CLAIM_COLUMNS, LABEL
from tests.support.books import Record, change, claim, day

TARIFF = {"Dental": (900e3, 200e3), "Ear, Nose": (600e3, 150e3), "Flat": (275e3, 0.0)}
EMPLOYERS = ["EMP001", "EMP002", "EMP003", "007", "a/b=c%20 d", "*"]
PROVIDERS = [f"PROV{number:03d}" for number in range(1, 25)]
PATIENTS = [f"PAT{number:05d}" for number in range(1, 251)]

EDGE_CASE_STRINGS = [
    "",
    " ",
    "dental",
    " Dental",
    'say "ah"',
    "two\nlines",
    "back\\",
    "Déntál 運動",
    "😀",
]
EDGE_CASE_AMOUNTS = [
    math.nan,
    math.nan,
    0.0,
    -5_000.0,
    0.25,
    1e-7,
    123_456.789,
    12_345_678.5,
]

MALFORMED_LINES = [
    "",
    " ",
    ",,,,,,,,,,",
    "-- export interrupted --",
    "#1,P,E,V,4,F,Dental,1.0,2025-01-01,2025-01-02,TRUE",
    "B1,P,E,V,4",
    "B2,P,E,V,4,F,Dental,1.0,2025-01-01,2025-01-02,False,",
    "B3,P,E,V,4.0,F,Dental,1.0,2025-01-01,2025-01-02,False",
    "B4,P,E,V,2147483648,F,Dental,x,2025-01-01,2025-01-02,False",
    'B5,P,E,V,4,F,Dental,"1,000",2025-01-01,2025-01-02,False',
    "B6,P,E,V,4,F,Dental,1d,2025-01-01,2025-01-02,False",
    "B7,P,E,V,4,F,Dental,Infinity,2025-01-01,2025-01-02,False",
    "B8,P,E,V,4,F,Dental,1.0,2025-02-29,2025-1-2,False",
    "B9,P,E,V,4,F,Dental,1.0,2025-01-01,2025-1-2,False",
    "B10,P,E,V,4,F,Dental,1.0,2025-01-01,2025-01-02,yes",
    "B11,P,E,V, 4,F,Dental,1.0,2025-01-01,2025-01-02,False",
    '"B12","","E","V","-4","F"," a ""b"", c ","-.5","2024-02-29","","fAlSe"',
    "B13,,,,,,,,,,",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate records for every warehouse table, keyed by table name."""
    rng = random.Random(seed)
    unique_claims = [_make_claim(rng, number) for number in range(999_500, 1_000_400)]
    unique_claims += _make_ring_claims(rng) + _make_duplicate_claims(rng, unique_claims)
    claims = unique_claims + rng.sample(unique_claims, 30) + [unique_claims[5]] * 120
    rng.shuffle(claims)
    return {
        "claims": claims,
        "claim_changes": _make_changes(rng),
        "claim_audits": _make_audits(rng, unique_claims),
        "claim_csv_lines": _make_csv_lines(rng, claims[:400]),
        "members": [_make_member(rng, patient_id) for patient_id in PATIENTS],
        "providers": [
            {
                "provider_id": provider_id,
                "provider_name": f"Practice {number}",
                "provider_kind": (
                    [None, "clinic", "ward", "clinic"][number % 4] if number else "x"
                ),
                "test_pool": number % 8 == 3,
            }
            for number, provider_id in enumerate([*PROVIDERS[:-2], "PROV900"])
        ],
        "employers": [
            {"employer_id": e, "employer_name": f"{e} Ltd"} for e in [*EMPLOYERS, ""]
        ],
        "category_costs": [
            {"diagnosis_category": category, "mean_cost": mean, "std_cost": stddev}
            for category, (mean, stddev) in TARIFF.items()
        ],
        "saved_filters": [
            {
                "filter_id": number,
                "employer_ids": employer_ids,
                "only_flagged": number % 2 == 1,
            }
            for number, employer_ids in enumerate(
                [
                    [],
                    None,
                    ["EMP001", "EMP001", None],
                    ["*", ""],
                    [None],
                    ["nobody"],
                    EMPLOYERS,
                ]
            )
        ],
        "events": [_make_event(rng, number) for number in range(500)],
    }


def _maybe_edge_case(rng: random.Random, default: Any, *edge_cases: Any) -> Any:
    return rng.choice([None, None, *edge_cases]) if rng.random() < 0.06 else default


def _make_claim(rng: random.Random, number: int) -> Record:
    provider_id = PROVIDERS[0] if rng.random() < 0.35 else rng.choice(PROVIDERS)
    category = rng.choice(list(TARIFF))
    cost_multiplier = (
        4 if provider_id == PROVIDERS[7] else 7 if rng.random() < 0.03 else 1
    )
    amount = round(rng.gauss(*TARIFF[category]) * cost_multiplier, -3)
    visit_offset = rng.choice([rng.randrange(150), rng.randrange(280, 546)])
    return claim(
        number,
        patient_id=_maybe_edge_case(
            rng, "PAT00000" if rng.random() < 0.3 else rng.choice(PATIENTS), ""
        ),
        employer_id=_maybe_edge_case(rng, rng.choice(EMPLOYERS), "emp001", ""),
        provider_id=_maybe_edge_case(rng, provider_id, ""),
        age=_maybe_edge_case(rng, rng.randrange(71), -1, 999),
        gender=_maybe_edge_case(rng, rng.choice("MF"), "f", ""),
        diagnosis_category=_maybe_edge_case(rng, category, *EDGE_CASE_STRINGS),
        claim_amount=_maybe_edge_case(rng, amount, *EDGE_CASE_AMOUNTS),
        visit_date=_maybe_edge_case(rng, day(visit_offset), day(-800)),
        report_date=_maybe_edge_case(
            rng, day(visit_offset + rng.choice([-2, 0, 1, 5, 20, 40, 200]))
        ),
        **{LABEL: _maybe_edge_case(rng, cost_multiplier > 1)},
    )


def _make_ring_claims(rng: random.Random) -> list[Record]:
    """Generate fraud ring claims: each patient visits four consecutive providers within a week."""
    visits = [(patient, visit) for patient in range(18) for visit in range(4)]
    ring_claims = [
        claim(
            2_000 + number,
            patient_id=f"RING{patient}",
            provider_id=f"PROV{100 + patient // 3 * 3 + patient // 12 * 9 + visit}",
            claim_amount=round(rng.gauss(*TARIFF["Dental"]), -3),
            visit_date=day(patient * 28 + visit * 2),
            **{LABEL: True},
        )
        for number, (patient, visit) in enumerate(visits)
    ]
    unpriced_claim = claim(
        1, provider_id="PROV777", diagnosis_category="Unpriced", claim_amount=None
    )
    return [*ring_claims, unpriced_claim]


def _make_duplicate_claims(rng: random.Random, claims: list[Record]) -> list[Record]:
    originals = rng.choices(rng.sample(claims, 12), k=20)
    return [
        original
        | {"claim_id": f"AGAIN{number}", LABEL: True}
        | {
            "report_date": rng.choice(
                [original["report_date"], None, day(560), day(570)]
            )
        }
        for number, original in enumerate(originals)
    ]


def _make_changes(rng: random.Random) -> list[Record]:
    changes = []
    for change_id in range(240):
        number = (
            1_000_300 if rng.random() < 0.3 else rng.randrange(1_000_300, 1_000_450)
        )
        change_type = rng.choice(["new", "new", "amend", "void", "VOID"])
        minute = rng.randrange(40) * 720
        changes.append(
            change(change_id, minute, change_type, number, **_make_claim(rng, number))
        )
    return changes + rng.sample(changes, 25)


def _make_audits(rng: random.Random, claims: list[Record]) -> list[Record]:
    fraud_claims = [record for record in claims if record[LABEL]]
    audited_claims = rng.choices(claims, k=150) + rng.choices(fraud_claims, k=60)
    audited_claims += [claims[5]] * 60 + [claim(7)]
    return [
        {
            "audit_id": number,
            "claim_id": record["claim_id"],
            "audited_at": datetime.combine(
                record["report_date"] or day(0), datetime.min.time()
            )
            + timedelta(
                days=rng.choice([0, 0, 30, 90, 91]), seconds=rng.choice([-1, 0, 86_399])
            ),
            "verdict": _maybe_edge_case(
                rng, "fraud" if record[LABEL] else "clean", "unclear", "Fraud", "fraud"
            ),
        }
        for number, record in enumerate(audited_claims)
    ]


def _make_csv_lines(rng: random.Random, claims: list[Record]) -> list[Record]:
    def to_csv_line(record: Record) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record.values())
        return (
            buffer.getvalue()
            .removesuffix("\r\n")
            .replace("\n", " ")
            .replace(",nan,", ",NaN,")
        )

    header = ",".join(CLAIM_COLUMNS)
    lines = [*map(to_csv_line, claims), *MALFORMED_LINES, header]
    rng.shuffle(lines)
    corrected_lines = [
        to_csv_line(record | {"claim_amount": 1_000.0}) for record in claims[:40]
    ]
    lines_by_file = {
        "a 1+1%20.csv": lines[:200] + corrected_lines,
        "b.csv": lines[200:],
        "b_again.csv": lines[200:],
        "c [header only].csv": [],
        "d.csv": corrected_lines,
    }
    line_records = [
        {"file_name": file_name, "line_no": line_no, "raw_line": raw_line}
        for file_name, file_lines in lines_by_file.items()
        for line_no, raw_line in enumerate([header, *file_lines], start=1)
    ]
    rng.shuffle(line_records)
    return [
        record | {"line_id": line_id} for line_id, record in enumerate(line_records)
    ]


def _make_member(rng: random.Random, patient_id: str) -> Record:
    return {
        "patient_id": patient_id,
        "employer_id": _maybe_edge_case(rng, rng.choice(EMPLOYERS)),
        "age": _maybe_edge_case(rng, rng.randrange(71)),
        "gender": _maybe_edge_case(rng, rng.choice("MF")),
    }


def _make_event(rng: random.Random, number: int) -> Record:
    user_id = rng.choice([0, rng.randrange(20)])
    value = rng.gauss(500 if user_id == 9 else 50, 10)
    return {
        "event_id": number // 2,
        "ts": _maybe_edge_case(
            rng, datetime(2025, 3, 28) + timedelta(minutes=rng.randrange(20_000))
        ),
        "user_id": _maybe_edge_case(rng, user_id),
        "event_type": _maybe_edge_case(rng, rng.choice(["view", "buy"]), ""),
        "value": _maybe_edge_case(rng, value, math.nan, math.inf, -math.inf),
    }
