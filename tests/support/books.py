"""Helpers for building and reading small synthetic claims datasets."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimsieve.schema import LABEL, TABLE_SCHEMAS

Record = dict[str, Any]


def day(offset: int | None) -> date | None:
    """Return the date `offset` days after 2025-01-01, or None if `offset` is None."""
    return None if offset is None else date(2025, 1, 1) + timedelta(days=offset)


def claim(number: int, **values: Any) -> Record:
    """Build a default claim record with its own patient ID, overriding fields with `values`."""
    return {
        "claim_id": f"CLM{number:06d}",
        "patient_id": f"PAT{number:05d}",
        "employer_id": "EMP001",
        "provider_id": "PROV001",
        "age": 40,
        "gender": "F",
        "diagnosis_category": "Dental",
        "claim_amount": 100_000.0,
        "visit_date": day(0),
        "report_date": day(3),
        LABEL: False,
    } | values


def change(
    change_id: int, minute: int, change_type: str, number: int, **values: Any
) -> Record:
    """Build a change record for claim `number`, timestamped `minute` minutes after 2026-07-01."""
    changed_at = datetime(2026, 7, 1) + timedelta(minutes=minute)
    payload = claim(number, **values)
    payload = {"claim_id": payload["claim_id"]} if change_type == "void" else payload
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "change_type": change_type,
    } | payload


def audit(audit_id: int, number: int, offset: int) -> Record:
    """Build an audit record with no verdict for claim `number`, at 23:59 on `day(offset)`."""
    audited_at = datetime(2025, 1, 1, 23, 59) + timedelta(days=offset)
    return {
        "audit_id": audit_id,
        "claim_id": claim(number)["claim_id"],
        "audited_at": audited_at,
    }


def arrow_table(table_name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing fields are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def table(spark: SparkSession, table_name: str, records: Iterable[Record]) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(
        arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def make_claims_df(spark: SparkSession, **columns: Iterable[Any]) -> DataFrame:
    """Build a claims DataFrame from per-column values, using defaults for the other columns."""
    rows = enumerate(zip(*columns.values(), strict=True), start=1)
    return table(
        spark, "claims", [claim(n, **dict(zip(columns, row))) for n, row in rows]
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write all tables to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[Record]:
    """Read a table as a list of records without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_frame(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a table into pandas, where null and NaN amounts are indistinguishable."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def to_frame(rows: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas with the same dtypes as `read_frame`."""
    return rows.toArrow().to_pandas()


def values(rows: DataFrame, *columns: str, by: str = "claim_id") -> list[Any]:
    """Collect `columns` ordered by `by`, as scalars for one column or tuples for several."""
    collected = [tuple(row) for row in rows.orderBy(by).select(*columns).collect()]
    return [row[0] for row in collected] if len(columns) == 1 else collected
