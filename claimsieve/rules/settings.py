"""Rule configuration: input columns, thresholds and flag reason labels."""

from dataclasses import dataclass

# Maps each rule name to its flag column, in the order that flag reasons are listed.
RULE_FLAGS = {
    "provider": "flagged_provider",
    "amount": "flagged_amount",
    "frequency": "flagged_frequency",
}

# The label shown to claim handlers for each rule that fired.
REASON_LABELS = {
    "provider": "Provider outlier (biaya rata-rata jauh di atas normal)",
    "amount": "Nominal klaim jauh di luar wajar untuk kategori diagnosis",
    "frequency": "Frekuensi klaim pasien mencurigakan (potential doctor shopping)",
}


@dataclass(frozen=True)
class Columns:
    """The names of the five input columns that the rules read."""

    provider: str = "provider_id"
    patient: str = "patient_id"
    category: str = "diagnosis_category"
    amount: str = "claim_amount"
    visit: str = "visit_date"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the screening rules.

    Attributes:
        z_threshold: a provider is flagged when its z-score is strictly above this value.
        iqr_multiplier: the distance from the quartiles to the fences, in interquartile ranges.
        window_days: the maximum number of whole days between a burst's first and last claim.
        min_claims: the minimum number of claims in a burst.
    """

    z_threshold: float = 2.5
    iqr_multiplier: float = 1.5
    window_days: int = 30
    min_claims: int = 4

    def __post_init__(self) -> None:
        for name, minimum in (
            ("iqr_multiplier", 0),
            ("window_days", 0),
            ("min_claims", 1),
        ):
            if getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, not {getattr(self, name)}"
                )


COLUMNS = Columns()
THRESHOLDS = Thresholds()
