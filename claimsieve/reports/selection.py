"""Filters that select the scored claims for a report.

A filter consists of an employer list (null or empty matches every claim) and a flagged-only option.
Filters are applied after scoring, so they never affect scores, fences or flags.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    explode,
    flatten,
    inline,
    lit,
    size,
    some,
    struct,
    transform,
    when,
)

from claimsieve.functions.names import columns_except, make_temp_column_names
from claimsieve.operators.lookup import attach
from claimsieve.sources.workspace import fits_broadcast, materialize

_ALL_EMPLOYERS_SCOPE = "*"
_EMPLOYER_SCOPE_PREFIX = "="

# Longer employer lists are handled by the join instead of being pushed down as an IN predicate.
_MAX_IN_LIST_SIZE = 1_000


def select_claims(
    scored: DataFrame,
    employers: Sequence[str] | None = None,
    only_flagged: bool = False,
) -> DataFrame:
    """Apply one filter using predicates that can be pushed down to a stored scored table."""
    if employers:
        scored = scored.filter(col("employer_id").isin(*employers))
    return scored.filter("is_flagged") if only_flagged else scored


def single_filter(
    spark: SparkSession, employers: Sequence[str] = (), only_flagged: bool = False
) -> DataFrame:
    """Build a single-row table of saved filters, for running any panel ad hoc."""
    return spark.range(1, 2, numPartitions=1).select(
        col("id").alias("filter_id"),
        lit(list(employers)).cast("array<string>").alias("employer_ids"),
        lit(only_flagged).alias("only_flagged"),
    )


def prefilter_claims(scored: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Return a superset of the claims matching any saved filter, using predicate pushdown.

    If all filters are flagged-only, the unflagged part of a snapshot is never read.
    """
    matches_all_employers = coalesce(array_size("employer_ids"), lit(0)) == 0
    only_flagged, needs_all_employers = saved_filters.agg(
        every("only_flagged"), some(matches_all_employers)
    ).first()
    if needs_all_employers:
        return select_claims(scored, only_flagged=only_flagged)
    distinct_employers = (
        saved_filters.select(explode("employer_ids")).dropna().distinct()
    )
    employers = [
        employer for (employer,) in distinct_employers.take(_MAX_IN_LIST_SIZE + 1)
    ]
    return select_claims(
        scored, employers if len(employers) <= _MAX_IN_LIST_SIZE else (), only_flagged
    )


def expand_by_employer_list(df: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Return each row once per saved filter whose employer list matches it.

    Appends `filter_id` and `only_flagged`. Each row has two scope keys, one for its employer and
    one for all employers. Each filter lists scope keys, so matching is an equi-join. Pre-aggregate
    `df` by employer where the report allows it.

    If the filters are too large to broadcast, rows are shuffled by employer only. The all-employer
    filters, which match every row, are then added as a single array of ids via a scalar subquery.
    """
    employer_scopes = transform(
        array_distinct("employer_ids"),
        lambda employer: concat(lit(_EMPLOYER_SCOPE_PREFIX), employer),
    )
    filter_scopes = when(size("employer_ids") > 0, employer_scopes).otherwise(
        array(lit(_ALL_EMPLOYERS_SCOPE))
    )
    scope_col, filters_col = make_temp_column_names(df, "scope", "filters")
    df = df.drop("filter_id", "only_flagged")
    scoped_filters = saved_filters.select(
        "filter_id", "only_flagged", explode(filter_scopes).alias(scope_col)
    )
    row_scope = concat(lit(_EMPLOYER_SCOPE_PREFIX), "employer_id")
    if fits_broadcast(saved_filters):
        scoped_rows = df.withColumn(
            scope_col, explode(array(lit(_ALL_EMPLOYERS_SCOPE), row_scope))
        )
        return scoped_rows.join(broadcast(scoped_filters), scope_col).drop(scope_col)
    filters_agg = collect_list(struct("filter_id", "only_flagged")).alias(filters_col)
    filters_by_scope = materialize(scoped_filters.groupBy(scope_col).agg(filters_agg))
    all_employer_filters = (
        filters_by_scope.filter(col(scope_col) == _ALL_EMPLOYERS_SCOPE)
        .select(filters_col)
        .scalar()
    )
    return (
        attach(df.withColumn(scope_col, row_scope), filters_by_scope, scope_col)
        .withColumn(
            filters_col,
            flatten(array_compact(array(filters_col, all_employer_filters))),
        )
        .select(*columns_except(df), inline(filters_col))
    )


def expand_by_saved_filter(df: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Return each row once per matching saved filter, with `filter_id` as the first column."""
    return (
        expand_by_employer_list(df, saved_filters)
        .filter(col("is_flagged") | ~col("only_flagged"))
        .select("filter_id", *columns_except(df, "filter_id", "only_flagged"))
    )
