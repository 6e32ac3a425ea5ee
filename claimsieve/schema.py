"""Explicit schemas for the library's input tables. Monetary amounts are in rupiah."""

from pyspark.sql.types import ArrayType, DataType, StringType, StructType

LABEL = "is_injected_fraud"

# Value constraints for a valid claim.
AGE_RANGE = (0, 70)
GENDERS = ("M", "F")
MIN_AMOUNT = 50_000
AMOUNT_STEP = 1_000


def _schema(**column_types: str | DataType) -> StructType:
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


# Columns that an amendment can update: every claim column except the ID and the label.
_CLAIM_VALUES = {
    "patient_id": "string",
    "employer_id": "string",
    "provider_id": "string",
    "age": "integer",
    "gender": "string",
    "diagnosis_category": "string",
    "claim_amount": "double",
    "visit_date": "date",
    "report_date": "date",
}

CLAIM_SCHEMA = _schema(claim_id="string", **_CLAIM_VALUES, is_injected_fraud="boolean")
CLAIM_COLUMNS = tuple(CLAIM_SCHEMA.names)

TABLE_SCHEMAS = {
    "claims": CLAIM_SCHEMA,
    "claim_changes": _schema(
        change_id="long",
        changed_at="timestamp_ntz",
        change_type="string",
        claim_id="string",
        **_CLAIM_VALUES,
    ),
    "claim_audits": _schema(
        audit_id="long",
        claim_id="string",
        audited_at="timestamp_ntz",
        verdict="string",
        note="string",
    ),
    "claim_csv_lines": _schema(
        line_id="long", file_name="string", line_no="long", raw_line="string"
    ),
    "members": _schema(
        patient_id="string", employer_id="string", age="integer", gender="string"
    ),
    "providers": _schema(
        provider_id="string",
        provider_name="string",
        provider_kind="string",
        test_pool="boolean",
    ),
    "employers": _schema(employer_id="string", employer_name="string", sector="string"),
    "category_costs": _schema(
        diagnosis_category="string", mean_cost="double", std_cost="double"
    ),
    "saved_filters": _schema(
        filter_id="long", employer_ids=ArrayType(StringType()), only_flagged="boolean"
    ),
    "events": _schema(
        event_id="long",
        ts="timestamp_ntz",
        user_id="long",
        event_type="string",
        value="double",
    ),
}
