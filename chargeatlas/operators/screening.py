"""A Bloom filter for pre-filtering rows, without a shuffle, against a key set that is too large to broadcast."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.operators.joins import max_broadcast_rows
from chargeatlas.operators.lineage import materialise

_WORDS_PER_BLOCK = 16
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A Bloom filter stored as a broadcast table, with no false negatives and a false positive rate below 1%.

    It uses about two bytes per key. Its size is capped at the broadcast limit, at the cost of more false positives.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, keys_df: DataFrame, key_count: int) -> BloomFilter:
        """Build a filter sized for about ``key_count`` keys, using all columns as a composite key."""
        desired_blocks = math.ceil(key_count / (_KEYS_PER_WORD * _WORDS_PER_BLOCK))
        block_count = max(
            min(
                desired_blocks,
                max_broadcast_rows(keys_df.sparkSession, _WORDS_PER_BLOCK + 4),
            ),
            1,
        )
        words = (
            F.expr(f"bit_or(if(_word = {word_index}, _bits, 0L))")
            for word_index in range(_WORDS_PER_BLOCK)
        )
        # Repartition before grouping, or partial aggregation would make every task shuffle a copy of every block.
        positions_df = keys_df.select(
            _bloom_position(keys_df.columns, block_count)
        ).repartition("_block")
        return cls(
            materialise(
                positions_df.groupBy("_block").agg(F.array(*words).alias("_words"))
            ),
            block_count,
        )

    def with_verdict(
        self, df: DataFrame, key_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a boolean column indicating whether the filter might contain each row's key.

        ``key_cols`` must have the same types as the filter's keys. Keys that contain a null never match.
        """
        not_null_sql = " AND ".join(f"`{key}` IS NOT NULL" for key in key_cols)
        return (
            df.select("*", *_bloom_position(key_cols, self.block_count))
            .join(F.broadcast(self.blocks), "_block", "left")
            .select(
                *df.columns,
                F.expr(f"{not_null_sql} AND (_words[_word] & _bits) <=> _bits").alias(
                    output_col
                ),
            )
        )


def _bloom_position(key_cols: Sequence[str], block_count: int) -> list[Column]:
    """Derive a key's ``_block`` index, ``_word`` index and ``_bits`` mask from a single hash."""
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in key_cols)})"
    bit_masks = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    word_hash_sql = f"shiftrightunsigned({hash_sql}, {6 * _BITS_PER_KEY})"
    return [
        F.expr(f"({word_hash_sql} div {_WORDS_PER_BLOCK}) % {block_count} AS _block"),
        F.expr(f"int({word_hash_sql} % {_WORDS_PER_BLOCK}) AS _word"),
        F.expr(f"{' | '.join(bit_masks)} AS _bits"),
    ]
