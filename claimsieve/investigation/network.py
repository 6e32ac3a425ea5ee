"""Graph analysis of providers connected by shared patients."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, when, xxhash64

from claimsieve.functions.measures import safe_divide, sum_counts, total
from claimsieve.investigation.patients import burst_claims
from claimsieve.operators.graphs import connected_components, modularity_communities
from claimsieve.operators.lookup import attach, attach_all, repeated_matching
from claimsieve.operators.numbering import with_row_numbers, top_k_per_group
from claimsieve.operators.overlap import overlap_graph, overlapping_pairs
from claimsieve.rules.provider import exceeds_threshold, fit_provider_scores
from claimsieve.rules.settings import THRESHOLDS, Thresholds
from claimsieve.sources.workspace import run_concurrently, materialize, materialize_step


def build_patient_provider_edges(claims: DataFrame) -> DataFrame:
    """Materialize the distinct, non-null patient-provider pairs."""
    return materialize(claims.select("patient_id", "provider_id").dropna().distinct())


def shared_burst_providers(
    claims: DataFrame, min_shared: int = 3, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return provider pairs whose burst claims have at least `min_shared` patients in common."""
    edges = build_patient_provider_edges(burst_claims(claims, thresholds))
    pairs, patient_counts = run_concurrently(
        claims.sparkSession,
        lambda: materialize(
            overlapping_pairs(edges, "provider_id", "patient_id", min_shared)
        ),
        lambda: materialize(edges.groupBy("provider_id").count()),
    )
    with_counts = attach_all(
        pairs,
        *[(patient_counts.toDF(side, f"patients_{side}"), [side]) for side in "ab"],
    )
    pair_stats = with_counts.toDF(
        "provider_a", "provider_b", "shared_patients", "patients_a", "patients_b"
    )
    union_size = col("patients_a") + col("patients_b") - col("shared_patients")
    return pair_stats.withColumn("jaccard", col("shared_patients") / union_size)


def find_provider_rings(
    claims: DataFrame, min_shared: int = 3, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Find suspected fraud rings as connected components of the `shared_burst_providers` graph.

    `ring_id` is the smallest provider id in the ring.
    """
    patient_edges = build_patient_provider_edges(burst_claims(claims, thresholds))
    provider_edges, degrees = overlap_graph(
        patient_edges, "provider_id", "patient_id", min_shared
    )
    rings = connected_components(provider_edges).join(degrees, "vertex")
    return rings.toDF("provider_id", "ring_id", "ring_size", "link_count")


def propagate_risk(
    claims: DataFrame,
    *,
    iterations: int = 10,
    restart: float = 0.15,
    z_threshold: float = THRESHOLDS.z_threshold,
) -> DataFrame:
    """Propagate risk scores from flagged providers to providers that share their patients.

    Flagged providers start with risk 1 and all others with 0. Each iteration sets a patient's risk
    to the mean risk of their providers, then sets a provider's risk to
    `restart * initial risk + (1 - restart) * mean patient risk`.
    """
    edges, scores = run_concurrently(
        claims.sparkSession,
        lambda: build_patient_provider_edges(claims),
        lambda: fit_provider_scores(claims),
    )
    patient_counts = edges.groupBy("provider_id").agg(count("*").alias("patient_count"))
    is_flagged = exceeds_threshold("provider_z_score", z_threshold).alias(
        "flagged_provider"
    )
    providers = materialize(
        patient_counts.join(scores, "provider_id").select(
            "provider_id", is_flagged, "patient_count"
        )
    )
    initial_risk = col("flagged_provider").cast("double")
    updated_risk = restart * initial_risk + (1 - restart) * col("risk")

    risks = providers.withColumn("risk", initial_risk)
    with (
        repeated_matching(edges, "provider_id") as join_on_provider,
        repeated_matching(edges, "patient_id") as join_on_patient,
    ):

        def propagate_once(risks: DataFrame) -> DataFrame:
            edge_risks = join_on_provider(risks.select("provider_id", "risk"))
            patient_risks = _mean_risk(edge_risks, "patient_id")
            neighbour_risks = _mean_risk(join_on_patient(patient_risks), "provider_id")
            return providers.join(neighbour_risks, "provider_id").withColumn(
                "risk", updated_risk
            )

        for _ in range(iterations):
            risks = materialize_step(
                claims.sparkSession, functools.partial(propagate_once, risks)
            )
    return risks


def find_communities(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Detect communities in the patient-provider graph.

    Returns the `community_id` of every provider and every patient that has an edge. Each patient
    is first contracted into their most visited provider. The resulting provider graph, which has
    no more edges than the original, is then clustered by modularity.
    """
    visit_counts = materialize(
        claims.dropna(subset=["patient_id", "provider_id"])
        .groupBy("patient_id", "provider_id")
        .agg(count("*").alias("claims"))
    )
    sort_order = (desc("claims"), xxhash64("patient_id", "provider_id"), "provider_id")
    primary_providers = materialize(
        top_k_per_group(visit_counts, 1, "patient_id", *sort_order).select(
            "patient_id", col("provider_id").alias("home")
        )
    )
    provider_edges = (
        attach(visit_counts, primary_providers, "patient_id")
        .groupBy(col("home").alias("a"), col("provider_id").alias("b"))
        .agg(count("*").alias("weight"))
    )
    communities = modularity_communities(materialize(provider_edges))
    patients = attach(
        primary_providers, communities.toDF("home", "community_id"), "home"
    ).drop("home")
    return communities.toDF("provider_id", "community_id"), patients


def rank_communities(
    scored: DataFrame, providers: DataFrame, patients: DataFrame
) -> DataFrame:
    """Rank the output of `find_communities` by the flagged share of its providers' billing."""
    member_counts = [
        members.groupBy("community_id").agg(count("*").alias(name))
        for name, members in (
            ("provider_count", providers),
            ("patient_count", patients),
        )
    ]
    positive_amount = when(col("claim_amount") > 0, col("claim_amount"))
    provider_totals = scored.groupBy("provider_id", "is_flagged").agg(
        count("*").alias("claims"), total(positive_amount).alias("billed")
    )
    community_totals = (
        provider_totals.join(providers, "provider_id")
        .groupBy("community_id")
        .agg(
            sum_counts("claims").alias("claim_count"),
            sum_counts("claims", where="is_flagged").alias("flagged_count"),
            total("billed").alias("billed_amount"),
            total("billed", where="is_flagged").alias("flagged_total"),
        )
        .withColumn("flagged_share", safe_divide("flagged_total", "billed_amount"))
    )
    metrics = (
        member_counts[0]
        .join(member_counts[1], "community_id", "left")
        .join(community_totals, "community_id")
        .fillna(0)
    )
    return with_row_numbers(metrics, desc("flagged_share"), "community_id")


def _mean_risk(edge_risks: DataFrame, group_key: str) -> DataFrame:
    return edge_risks.groupBy(group_key).agg(avg("risk").alias("risk"))
