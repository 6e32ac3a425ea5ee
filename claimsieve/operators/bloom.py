"""A DataFrame-backed Bloom filter for ruling out non-matching rows without a shuffle.

The filter is split into blocks of eight words, and a key sets one bit in each word of one block
(Putze, Sanders and Singler, 2007). Each block is a row, so building the filter is an aggregation
and probing it is a broadcast join.
"""

import functools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from claimsieve.functions.measures import null_to_false
from claimsieve.functions.names import TempColumnNames
from claimsieve.sources.workspace import materialize

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


class BloomFilter:
    """A Bloom filter over the keys of a materialized table, given as their 64-bit `key_hash`.

    At 16 bits per key, the false positive rate is about 0.1%. The filter is capped at `most_bytes`
    to bound its broadcast size; beyond that, more keys only raise the false positive rate.
    """

    def __init__(
        self,
        table: DataFrame,
        key_hash: Column,
        *,
        bits_per_key: int = 16,
        most_bytes: int = 2**26,
    ) -> None:
        required_blocks = math.ceil(table.count() * bits_per_key / 8 / _BLOCK_BYTES)
        self.blocks = max(1, min(required_blocks, most_bytes // _BLOCK_BYTES))
        masks = [
            expr(f"shiftleft(1L, {_bit_position_sql('hash', i)})")
            for i in range(_WORDS_PER_BLOCK)
        ]
        self._words = materialize(
            table.select(key_hash.alias("hash"))
            .groupBy(self._block("hash").alias("block"))
            .agg(*[bit_or(mask).alias(f"word_{i}") for i, mask in enumerate(masks)])
        )

    def probe(self, df: DataFrame, key_hash: Column, output_col: str) -> DataFrame:
        """Append `output_col`, which is true for every key in the table and false for most others."""
        temp_names = TempColumnNames(df.withColumn(output_col, lit(None)))
        hash_col, block_col, *word_cols = map(
            temp_names.new, ["hash", *self._words.columns]
        )
        blocks_df = broadcast(self._words.toDF(block_col, *word_cols))
        bit_checks = [
            expr(f"bit_get({word_col}, {_bit_position_sql(hash_col, i)}) = 1")
            for i, word_col in enumerate(word_cols)
        ]
        return (
            df.withColumn(hash_col, key_hash)
            .join(blocks_df, self._block(hash_col) == col(block_col), "left")
            .withColumn(
                output_col, null_to_false(functools.reduce(operator.and_, bit_checks))
            )
            .drop(*temp_names.given)
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        flag_col = TempColumnNames(df).new("passes")
        probed_df = self.probe(df, key_hash, flag_col)
        return probed_df.filter(col(flag_col)).drop(flag_col), probed_df.filter(
            ~col(flag_col)
        ).drop(flag_col)

    def _block(self, hash_col: str) -> Column:
        return pmod(xxhash64(hash_col), lit(self.blocks))


def _bit_position_sql(hash_col: str, word_index: int) -> str:
    """Return SQL for a key's bit position in a word. Each word uses a different six hash bits."""
    return f"int(shiftright({hash_col}, {6 * word_index}) & 63)"
