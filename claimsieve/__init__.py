"""Screen medical insurance claims for fraud with Apache Spark."""

from claimsieve.rules.amount import flag_amount_outliers
from claimsieve.rules.frequency import flag_frequency_outliers
from claimsieve.rules.provider import flag_provider_outliers
from claimsieve.rules.scoring import Baseline, FittedRules, flag_claims, score_claims
from claimsieve.rules.settings import Columns, Thresholds
from claimsieve.session import build_session

__all__ = [
    "Baseline",
    "Columns",
    "FittedRules",
    "Thresholds",
    "build_session",
    "flag_amount_outliers",
    "flag_claims",
    "flag_frequency_outliers",
    "flag_provider_outliers",
    "score_claims",
]
