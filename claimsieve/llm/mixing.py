"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), without UDFs.

A document's sampling `rate` is its expected number of copies. Among all rates that meet each
source's token target, those closest in relative entropy to one copy per document are
`exp(tilt * size)`, capped at the repeat limit. The tilts, one per source, minimise a convex dual.
Its gradient is the sampled tokens minus the target and its Hessian is diagonal, so each Newton
step is a single aggregation.

Sources are never collected to the driver, and no step sends an entire source to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    signum,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from claimsieve.llm.corpus import (
    project,
    restore_columns,
    with_temp_columns,
    materialize_and_clean_up,
)
from claimsieve.llm.rounding import is_rounded_up, plan_rounding, rounding_priority
from claimsieve.operators.lookup import attach, matching
from claimsieve.operators.numbering import with_row_numbers
from claimsieve.sources.workspace import materialize

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 200


class SourceMixture:
    """Resamples documents so that each source gets its share of a token budget.

    `docs` has `doc_id` and `source` columns, and `size` is an expression for a document's token
    count; null and negative sizes count as 0. `weights` has `source` and `weight` columns. Null is
    a valid source. Sources without a positive weight are excluded, and multiple weights for the
    same source are summed.

    The total token budget is `budget` times the corpus size. No document gets more than
    `max_repeats` copies, so each target is capped at that multiple of the source's size and the
    excess is redistributed to the other sources. Each source's final token count is within half
    of one of its documents of the target.

    Documents of size 0 get one copy. Rows with the same id, source and size get the same number of
    copies, so they count as one document in the bound above. The result depends on `seed` and the
    data, not on row order or partitioning. Documents are never split or truncated, whatever their
    length. Empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column,
        weights: DataFrame,
        *,
        budget: float = 1.0,
        max_repeats: int = 3,
        seed: int = 0,
    ) -> None:
        if max_repeats < 1 or budget < 0:
            raise ValueError("max_repeats must be at least 1, and budget at least 0")
        self._docs = docs
        self._max_repeats = max_repeats
        self._working = {
            "_source": _source_key(),
            "size": greatest(size.cast("long"), lit(0)),
            "id_hash": xxhash64(lit(seed), "doc_id"),
        }
        self._sources = materialize_and_clean_up(
            docs.sparkSession, lambda: self._fit(weights, budget)
        )

    def decisions(self) -> DataFrame:
        """Return the documents with `size`, `source_size`, `target`, `rate` and `copies` appended.

        All input columns are preserved, except that these five overwrite any with the same name.
        """
        output_cols = ("size", "source_size", "target", "rate", "copies")
        return restore_columns(
            self._decided(), self._docs, **{name: col(name) for name in output_cols}
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row repeated `copies` times, unchanged."""
        exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
        return restore_columns(
            self._decided().withColumn("copy", exploded_copies), self._docs
        )

    def _decided(self) -> DataFrame:
        rows = attach(
            with_temp_columns(self._docs, **self._working), self._sources, "_source"
        )
        copies = floor("rate") + is_rounded_up().cast("long")
        return self._rated(rows).withColumn("copies", copies)

    def _fit(self, weights: DataFrame, budget: float) -> DataFrame:
        rows = materialize(project(self._docs, **self._working))
        # Documents with the same source and size share a rate, so the solver only needs their sum.
        sizes = materialize(
            rows.groupBy("_source", "size").agg(F.sum("size").alias("tokens"))
        )
        targets = _allocate_token_budget(sizes, weights, budget, self._max_repeats)
        tilts = _solve_tilts(sizes.filter(col("size") > 0), targets, self._max_repeats)
        sources = materialize(attach(targets, tilts, "_source"))
        rounding_plan = plan_rounding(
            self._rated(attach(rows, sources, "_source")), "_source"
        )
        return attach(sources, rounding_plan, "_source")

    def _rated(self, rows: DataFrame) -> DataFrame:
        rate = (
            when(col("weight") == 0, 0.0)
            .when(col("size") == 0, 1.0)
            .when(col("target") == 0, 0.0)
            .when(_is_exhausted(self._max_repeats), float(self._max_repeats))
            .otherwise(_tilted_rate(self._max_repeats))
        )
        priority = rounding_priority(
            col("rate"), xxhash64("id_hash", "_source", "size")
        )
        return rows.withColumn("rate", rate).withColumn("priority", priority)


def cycled_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sources = with_row_numbers(
        docs.select("source").distinct(), asc_nulls_last("source")
    )
    weight = lit([float(value) for value in cycle])[(col("position") - 1) % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def _source_key() -> Column:
    return coalesce(concat(lit("+"), col("source").cast("string")), lit(""))


def _is_exhausted(max_repeats: int) -> Column:
    return col("target") >= col("source_size") * max_repeats


def _tilted_rate(max_repeats: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_repeats)))


def _allocate_token_budget(
    sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Materialize each source's `source_size` and `weight`, and compute its `target`.

    Uses water-filling: tokens per unit of weight increase until uncapped sources use up the budget.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    weights = weights.groupBy(_source_key().alias("_source")).agg(
        F.sum(weight).alias("weight")
    )
    sources = sizes.groupBy("_source").agg(F.sum("tokens").alias("source_size"))
    sources = materialize(
        sources.join(weights, "_source", "left").fillna(0.0, "weight")
    )
    token_cap = col("source_size") * max_repeats
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * level >= token_cap
        corpus_tokens, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, token_cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(col("weight") * level, token_cap))
        level = max(level, (budget * corpus_tokens - capped_tokens) / uncapped_weight)
        prev_num_capped = num_capped


def _solve_tilts(sizes: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Solve for `tilt` per source with a positive, uncapped target, by safeguarded Newton steps.

    The solution is bracketed by the tilts that give the source's largest and smallest documents
    the mean rate. These can be orders of magnitude apart, so steps are taken in log space. A step
    that leaves the bracket or fails to halve the error falls back to bisection.
    """
    log_rate = log(col("target") / col("source_size"))
    uncapped_targets = targets.filter((col("target") > 0) & ~_is_exhausted(max_repeats))
    state = materialize(
        matching(sizes, uncapped_targets, "_source")
        .groupBy("_source", "target", "source_size")
        .agg(
            (log_rate / F.max("size")).alias("weak"),
            (log_rate / F.min("size")).alias("strong"),
        )
        .withColumns(
            {
                "tilt": _signed_geometric_mean("weak", "strong"),
                "error": lit(float("inf")),
            }
        )
        .drop("source_size")
    )
    tilt = col("tilt")
    gradient = col("gradient")
    rate = _tilted_rate(max_repeats)
    curvature = when(rate < max_repeats, rate * col("tokens") * col("size"))
    error = F.abs(gradient) / greatest("target", lit(1.0))
    is_overshoot = gradient * tilt > 0
    bracket = {
        "weak": when(is_overshoot, col("weak")).otherwise(tilt),
        "strong": when(is_overshoot, tilt).otherwise(col("strong")),
    }
    newton_tilt = tilt * exp(-try_divide(gradient, tilt * col("hessian")))
    is_safe = F.abs(newton_tilt).between(F.abs("weak"), F.abs("strong")) & (
        2 * error < col("error")
    )
    next_tilt = when(error <= _TOLERANCE, tilt).when(is_safe, newton_tilt)
    for _ in range(_MAX_NEWTON_STEPS):
        state = materialize(
            matching(sizes, state, "_source")
            .groupBy(*state.columns)
            .agg(
                (_decimal_sum(rate * col("tokens")) - col("target")).alias("gradient"),
                _decimal_sum(curvature).alias("hessian"),
            )
            .withColumns(bracket)
            .withColumns(
                {
                    "tilt": next_tilt.otherwise(
                        _signed_geometric_mean("weak", "strong")
                    ),
                    "error": error,
                }
            )
            .select(*state.columns)
        )
        if (state.agg(F.max("error")).first()[0] or 0) <= _TOLERANCE:
            return state.select("_source", "tilt")
    raise ArithmeticError(
        f"the rates did not converge in {_MAX_NEWTON_STEPS} Newton steps"
    )


def _signed_geometric_mean(left_col: str, right_col: str) -> Column:
    return signum(left_col) * sqrt(col(left_col) * col(right_col))


def _decimal_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike with doubles, the result is independent of row order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")
