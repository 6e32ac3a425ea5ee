"""Cluster providers into peer groups by case mix, for schemes that do not record provider kind."""

import functools
import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from claimsieve.functions.measures import is_finite
from claimsieve.operators.lookup import matching
from claimsieve.operators.numbering import with_row_numbers
from claimsieve.operators.standardize import standardize
from claimsieve.rules.provider import exceeds_threshold
from claimsieve.rules.settings import THRESHOLDS
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.workspace import run_concurrently, materialize

_PROVIDERS_PER_TASK = 200_000
_MIN_TASKS = 4

# Far more than k-means needs to converge. Reaching this limit raises an error.
_MOST_ITERATIONS = 1_000


def cluster_providers(
    claims: DataFrame,
    category_costs: DataFrame,
    folder: str,
    *,
    clusters: int = 4,
    restarts: int = 4,
    z_threshold: float = THRESHOLDS.z_threshold,
    seed: int = 42,
) -> DataFrame:
    """Cluster providers by their mix of tariff categories, and run the provider rule per cluster.

    A provider's profile is its share of claims in each category, so claim size never affects
    cluster assignment. Profiles are sparse vectors, so the tariff can have any number of
    categories. Each cluster's mean profile is saved to the `profiles` table in `folder`, omitting
    categories with no claims in that cluster.
    """
    spark = claims.sparkSession
    categories = category_costs.select("diagnosis_category")
    category_index = materialize(with_row_numbers(categories, "diagnosis_category"))
    providers = materialize(_build_provider_profiles(claims, category_index))
    vectors = providers.withColumn(
        "features", _sparse_vector("shares", category_index.count() + 1)
    )
    provider_count = providers.count()
    if provider_count:
        seeds = range(seed, seed + restarts)
        model = _fit_best_kmeans(materialize(vectors), provider_count, clusters, seeds)
        clustered = materialize(model.transform(vectors).drop("features"))
    else:
        clustered = providers.withColumn("cluster", lit(0))

    cluster_sizes = clustered.groupBy("cluster").agg(count("*").alias("provider_count"))
    mean_profiles = (
        clustered.select("cluster", inline("shares"))
        .groupBy("cluster", "position")
        .agg(F.sum("share").alias("shares"))
        .join(category_index, "position")
        .join(cluster_sizes, "cluster")
        .withColumn("mean_share", col("shares") / col("provider_count"))
        .select("cluster", "diagnosis_category", "mean_share", "provider_count")
    )
    CommitFolder(spark, folder).replace({"profiles": mean_profiles})

    scored = standardize(
        clustered.drop("shares"), "avg_claim_amount", "peer_z", within="cluster"
    )
    return scored.withColumn("flagged", exceeds_threshold("peer_z", z_threshold))


def _build_provider_profiles(claims: DataFrame, category_index: DataFrame) -> DataFrame:
    """Compute each provider's claim `shares`, indexed by the category's `position` in the tariff."""
    category_totals = (
        claims.filter(isnotnull("provider_id") & is_finite("claim_amount"))
        .groupBy("provider_id", "diagnosis_category")
        .agg(count("*").alias("claims"), F.sum("claim_amount").alias("amount"))
    )

    def to_share(entry: Column) -> Column:
        share = entry["claims"] / col("claim_count")
        return struct(entry["position"].alias("position"), share.alias("share"))

    return (
        matching(category_totals, category_index, "diagnosis_category")
        .groupBy("provider_id")
        .agg(
            F.sum("claims").alias("claim_count"),
            (F.sum("amount") / F.sum("claims")).alias("avg_claim_amount"),
            sort_array(collect_list(struct("position", "claims"))).alias("shares"),
        )
        .withColumn("shares", transform("shares", to_share))
    )


def _sparse_vector(shares_col: str, size: int) -> Column:
    """Build a sparse vector through a JSON round trip, as MLlib has no column function for this."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        col(shares_col)["position"].alias("indices"),
        col(shares_col)["share"].alias("values"),
    )
    vector_json = to_json(struct(fields.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _fit_best_kmeans(
    vectors: DataFrame, row_count: int, clusters: int, seeds: range
) -> KMeansModel:
    """Return the lowest-cost of several k-means fits, as one fit can end in a poor local optimum."""
    # Initialization samples each partition, so partitioning and row order must be deterministic.
    num_partitions = max(math.ceil(row_count / _PROVIDERS_PER_TASK), _MIN_TASKS)
    partitioned_df = vectors.repartition(
        num_partitions, "provider_id"
    ).sortWithinPartitions("provider_id")
    options = {"initSteps": 4, "maxIter": _MOST_ITERATIONS, "predictionCol": "cluster"}
    estimators = [KMeans(k=clusters, seed=seed, **options) for seed in seeds]
    models = run_concurrently(
        vectors.sparkSession,
        *[functools.partial(kmeans.fit, partitioned_df) for kmeans in estimators],
    )
    if any(model.summary.numIter >= _MOST_ITERATIONS for model in models):
        raise ArithmeticError(
            f"k-means has not converged in {_MOST_ITERATIONS} iterations"
        )
    return min(
        models, key=lambda model: round(model.summary.trainingCost / row_count, 9)
    )
