"""Clean raw claims before screening.

Duplicate rows inflate bursts and provider means, and a misspelt category gets its own IQR fences.
The job screens both the raw and the cleaned claims to show which flags were caused by dirty data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from claimsieve.functions.measures import finite_or_null
from claimsieve.functions.text import normalize_name
from claimsieve.jobs.screening import partition_snapshot
from claimsieve.operators.lookup import attach, attach_all, membership_lookup
from claimsieve.rules.scoring import flag_claims, score_claims
from claimsieve.rules.settings import THRESHOLDS, Thresholds
from claimsieve.schema import CLAIM_COLUMNS
from claimsieve.sources.commits import Commit, CommitFolder
from claimsieve.sources.tables import deduplicate_claims
from claimsieve.sources.workspace import run_concurrently, materialize, scratch_scope

_CATEGORY = "diagnosis_category"


def clean_and_screen(
    claims: DataFrame,
    tariff: DataFrame,
    folder: str,
    thresholds: Thresholds = THRESHOLDS,
) -> Commit:
    """Deduplicate claims and publish each to the `scored` snapshot or the `quarantine` table.

    `scored` contains the valid claims, mapped to the tariff's category names and scored on their
    own. `quarantine` contains the claims that the rules cannot fully evaluate, unmodified, with a
    `hold_reason`. Both include `flagged_before`, the flag computed on the raw table including
    duplicates. Input columns outside the claims schema are dropped, and only categories are
    corrected. `repairs` maps each corrected spelling to its `tariff_name`.
    """
    spark = claims.sparkSession
    columns = [name for name in CLAIM_COLUMNS if name in claims.columns]
    raw_claims = claims.select(*columns)
    with scratch_scope(spark):
        raw_scored, category_mapping = run_concurrently(
            spark,
            lambda: flag_claims(
                raw_claims, thresholds, judged=deduplicate_claims(raw_claims)
            ),
            lambda: build_category_mapping(claims, tariff),
        )
        raw_scored = raw_scored.select(
            *columns, col("is_flagged").alias("flagged_before")
        )
        mapped = attach(raw_scored, category_mapping, _CATEGORY)
        validated = materialize(mapped.withColumn("hold_reason", _quarantine_reason()))
        clean = validated.filter(isnull("hold_reason")).withColumn(
            _CATEGORY, col("tariff_name")
        )
        scored = score_claims(clean.drop("tariff_name", "hold_reason"), thresholds)
        scored = scored.select(*scored.drop("flagged_before").columns, "flagged_before")
        return CommitFolder(spark, folder).replace(
            {
                "scored": partition_snapshot(scored),
                "quarantine": validated.filter(isnotnull("hold_reason")).drop(
                    "tariff_name"
                ),
                "repairs": category_mapping.filter(
                    col(_CATEGORY) != col("tariff_name")
                ),
            }
        )


def cleaning_outcomes(commit: Commit) -> DataFrame:
    """Return each claim's category, quarantine reason and flags from a `clean_and_screen` commit.

    Quarantined claims are not rescored, so their `is_flagged` and `flag_reasons` are null.
    """
    common_columns = ("claim_id", _CATEGORY, "flagged_before")
    quarantined = attach(commit.read("quarantine"), commit.read("repairs"), _CATEGORY)
    quarantined = quarantined.withColumn(_CATEGORY, coalesce("tariff_name", _CATEGORY))
    clean = commit.read("scored").select(*common_columns, "is_flagged", "flag_reasons")
    quarantined = quarantined.select(
        "claim_id", _CATEGORY, "hold_reason", "flagged_before"
    )
    return quarantined.unionByName(clean, allowMissingColumns=True)


def build_category_mapping(claims: DataFrame, tariff: DataFrame) -> DataFrame:
    """Materialize a mapping from claim category to `tariff_name`, omitting unmatched categories.

    Names are matched on `normalize_name`. An exact match takes precedence, then the name that
    sorts first. Only distinct category values are compared, not individual claims.
    """

    def normalize_categories(df: DataFrame) -> DataFrame:
        categories = df.select(_CATEGORY).dropna().distinct()
        return materialize(categories.withColumn("key", normalize_name(_CATEGORY)))

    claim_categories, tariff_categories = run_concurrently(
        claims.sparkSession,
        lambda: normalize_categories(claims),
        lambda: normalize_categories(tariff),
    )
    fallback_names = materialize(
        tariff_categories.groupBy("key").agg(F.min(_CATEGORY).alias("smallest"))
    )
    joined = attach_all(
        claim_categories,
        (fallback_names, ["key"]),
        membership_lookup(tariff_categories, _CATEGORY, "is_listed"),
    )
    tariff_name = when(col("is_listed"), col(_CATEGORY)).otherwise(col("smallest"))
    return materialize(
        joined.select(_CATEGORY, tariff_name.alias("tariff_name")).dropna()
    )


def _quarantine_reason() -> Column:
    has_null_key = isnull("patient_id") | isnull("provider_id") | isnull(_CATEGORY)
    return (
        when(has_null_key, "missing_key")
        .when(isnull("tariff_name"), "unknown_category")
        .when(finite_or_null("claim_amount").isNull(), "missing_amount")
        .when(isnull("visit_date"), "missing_visit")
    )
