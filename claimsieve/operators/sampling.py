"""Deterministic random ordering and exact-size sampling.

Rows are ordered by a hash of their key. The hash's leading bits split them into evenly sized
blocks, so ranking runs per block and a sample only sorts the blocks it draws from.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
)

from claimsieve.functions.draws import RandomDraws
from claimsieve.functions.names import columns_except, make_temp_column_names
from claimsieve.operators.numbering import ensure_group_keys, block_row_offset
from claimsieve.sources.workspace import materialize, small_splits

# Use enough blocks for a 1% sample to span all shuffle partitions, capped at about a million.
_BLOCKS_PER_PARTITION = 100
_MAX_BLOCK_BITS = 20

# Maximum number of copies of one row that a single task has to emit.
_COPIES_PER_TASK = 100_000


def exact_sample(
    rows: DataFrame,
    keys: Sequence[str],
    size: Callable[[Column], Column],
    *,
    seed: int,
    name: str,
    within: Sequence[str] = (),
    outputs: Sequence[str] = ("population", "sample_size", "draw_no"),
) -> DataFrame:
    """Sample exactly `size(population)` rows from each stratum, uniformly without replacement.

    `keys` identify a row, and `within` names the non-null columns that form the strata. Samples
    with different `name`s are independent. Appends the stratum's `population` and `sample_size`,
    and `draw_no`, which numbers its sampled rows from 1; `outputs` renames these three columns.
    `rows` is scanned twice.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = min(
        (num_partitions * _BLOCKS_PER_PARTITION).bit_length(), _MAX_BLOCK_BITS
    )
    hash_col, block_col, count_col, offset_col = make_temp_column_names(
        rows, "draw", "block", "rows", "before"
    )
    population_col, sample_size_col = make_temp_column_names(
        rows, "population", "sample_size"
    )
    hashed, strata = ensure_group_keys(
        rows.withColumn(hash_col, RandomDraws(seed, *keys).bits(name)), within
    )
    hashed = hashed.withColumn(block_col, shiftright(hash_col, 64 - block_bits))
    sampled_blocks = (
        materialize(hashed.groupBy(*strata, block_col).agg(count("*").alias(count_col)))
        .select(
            *within,
            block_col,
            block_row_offset(count_col, block_col, strata).alias(offset_col),
            F.sum(count_col).over(Window.partitionBy(*strata)).alias(population_col),
        )
        .withColumn(sample_size_col, size(col(population_col)).cast("long"))
        .filter(col(offset_col) < col(sample_size_col))
    )
    rank_in_block = row_number().over(
        Window.partitionBy(*within, block_col).orderBy(hash_col, *keys)
    )
    output_exprs = dict(
        zip(
            outputs,
            [
                col(population_col),
                col(sample_size_col),
                col(offset_col) + rank_in_block,
            ],
        )
    )
    return (
        hashed.join(sampled_blocks, [*within, block_col])
        .select(
            *columns_except(rows, *outputs),
            *[expr.alias(alias) for alias, expr in output_exprs.items()],
        )
        .filter(col(outputs[2]) <= col(outputs[1]))
    )


def with_random_row_numbers(
    rows: DataFrame, keys: Sequence[str], output: str, *, seed: int
) -> DataFrame:
    """Append `output`, a 1-based row number in a random order determined by the seed and keys."""
    size_cols = make_temp_column_names(rows, "all_rows", "drawn_rows")
    options = {"seed": seed, "name": output, "outputs": [*size_cols, output]}
    return exact_sample(rows, keys, lambda population: population, **options).drop(
        *size_cols
    )


def seeded_shuffle(rows: DataFrame, key: str, *, seed: int) -> DataFrame:
    """Prepend a `position` column, from 1 to n, that defines a reproducible random order.

    Rows that share a key must be exact duplicates. Each duplicate gets its own position.
    """
    [duplicate_index_col] = make_temp_column_names(rows, "copy")
    with small_splits(rows.sparkSession):
        indexed = materialize(_with_duplicate_index(rows, duplicate_index_col))
    shuffled = with_random_row_numbers(
        indexed, [key, duplicate_index_col], "position", seed=seed
    )
    return shuffled.select("position", *columns_except(rows, "position"))


def _with_duplicate_index(rows: DataFrame, output: str) -> DataFrame:
    """Append `output`, a 1-based index within each group of identical rows.

    Duplicates are aggregated before the shuffle and exploded after it. Copies beyond the first
    `_COPIES_PER_TASK` of a row are repartitioned across additional tasks.
    """
    count_col, start_col = make_temp_column_names(rows, "copies", "from")
    row_counts = rows.groupBy(*columns_except(rows)).agg(count("*").alias(count_col))
    chunk_size = lit(_COPIES_PER_TASK).cast("long")
    overflow = (
        row_counts.filter(col(count_col) > chunk_size)
        .withColumn(start_col, explode(sequence(chunk_size + 1, count_col, chunk_size)))
        .repartition(*columns_except(rows), start_col)
    )
    chunks = row_counts.withColumn(start_col, lit(1).cast("long")).unionByName(overflow)
    chunk_end = least(col(start_col) + chunk_size - 1, count_col)
    return chunks.withColumn(output, explode(sequence(start_col, chunk_end))).drop(
        count_col, start_col
    )
