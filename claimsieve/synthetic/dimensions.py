"""Generate synthetic employers, providers, members and cost profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from claimsieve.functions.draws import RandomDraws
from claimsieve.functions.measures import clamp
from claimsieve.functions.text import format_id
from claimsieve.schema import AGE_RANGE, GENDERS, TABLE_SCHEMAS
from claimsieve.sources.tables import literal_table
from claimsieve.synthetic.urn import RowSampler

# Each diagnosis category with the mean and standard deviation of its cost, in rupiah.
DEFAULT_COST_PROFILES = (
    ("General Checkup", 500_000.0, 150_000.0),
    ("Respiratory (ISPA/Flu)", 750_000.0, 300_000.0),
    ("Digestive", 1_200_000.0, 500_000.0),
    ("Dental", 900_000.0, 400_000.0),
    ("Orthopedic", 5_000_000.0, 2_000_000.0),
    ("Cardiology", 12_000_000.0, 5_000_000.0),
    ("Maternity", 15_000_000.0, 6_000_000.0),
    ("Diabetes Management", 2_500_000.0, 1_000_000.0),
    ("Minor Surgery", 8_000_000.0, 3_000_000.0),
    ("Physiotherapy", 600_000.0, 200_000.0),
)

MEAN_AGE = 35
AGE_DEVIATION = 12


def default_category_costs(spark: SparkSession) -> DataFrame:
    """Return default cost profiles for a test set that is not modelled on a real tariff."""
    return literal_table(
        spark, DEFAULT_COST_PROFILES, *TABLE_SCHEMAS["category_costs"].names
    )


def make_employers(spark: SparkSession, count: int) -> DataFrame:
    """Generate employers with sequential IDs starting at EMP001."""
    return spark.range(1, count + 1).select(
        format_id("EMP", "id", 3).alias("employer_id")
    )


def make_providers(spark: SparkSession, count: int, pool_divisor: int = 8) -> DataFrame:
    """Generate providers with sequential IDs starting at PROV001.

    The last `count // pool_divisor` providers form the `test_pool` for injected markups.
    """
    return spark.range(1, count + 1).select(
        format_id("PROV", "id", 3).alias("provider_id"),
        (col("id") > count - count // pool_divisor).alias("test_pool"),
    )


def make_members(count: int, employers: DataFrame, *, seed: int = 42) -> DataFrame:
    """Generate members with sequential IDs starting at PAT00001.

    Employer and gender are sampled uniformly. Age is normally distributed, clamped to `AGE_RANGE`.
    """
    draws = RandomDraws(seed, "id")
    age = draws.normal("member/age", MEAN_AGE, AGE_DEVIATION).cast("int")
    gender_index = draws.integer("member/gender", 0, len(GENDERS) - 1).cast("int")
    member_ids = employers.sparkSession.range(1, count + 1)
    employer_sampler = RowSampler.of(employers.select("employer_id"), "employer_id")
    return employer_sampler.draw(member_ids, draws, "member/employer").select(
        format_id("PAT", "id", 5).alias("patient_id"),
        "employer_id",
        clamp(age, *AGE_RANGE).alias("age"),
        get(lit(list(GENDERS)), gender_index).alias("gender"),
    )


def list_dimensions(
    employers: DataFrame, providers: DataFrame, category_costs: DataFrame
) -> DataFrame:
    """Union a test set's three dimension tables into one, keyed by `dimension` and `id`."""

    def select_dimension(
        df: DataFrame, dimension: str, key: str, *attributes: str
    ) -> DataFrame:
        return df.select(
            lit(dimension).alias("dimension"), col(key).alias("id"), *attributes
        )

    providers = providers.withColumnRenamed("test_pool", "suspicious")
    costs = select_dimension(
        category_costs, "category", "diagnosis_category", "mean_cost", "std_cost"
    )
    return (
        select_dimension(employers, "employer", "employer_id")
        .unionByName(
            select_dimension(providers, "provider", "provider_id", "suspicious"),
            allowMissingColumns=True,
        )
        .unionByName(costs, allowMissingColumns=True)
    )
