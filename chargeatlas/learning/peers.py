"""Compute statistics over the most specific peer group that meets a minimum size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.operators.joins import broadcast_if_small


def with_peer_statistic(
    df: DataFrame,
    peers: DataFrame,
    levels: Sequence[Sequence[str]],
    statistic: Column,
    min_peers: int,
    output_col: str,
) -> DataFrame:
    """Add ``statistic`` aggregated over each row's ``peers`` at the first level with at least ``min_peers`` matches.

    Falls back to the global aggregate. Key matching is null-safe. All ``levels`` are aggregated in a single pass.
    """
    group_ids = [_group_id(index, level) for index, level in enumerate([*levels, []])]
    group_stats = broadcast_if_small(
        peers.withColumn("_group", F.explode(F.array(*group_ids)))
        .groupBy("_group")
        .agg(F.count("*").alias("_peers"), statistic.alias("_statistic"))
        .filter((F.col("_peers") >= min_peers) | (F.col("_group") == group_ids[-1]))
        .drop("_peers")
    )
    df = df.withColumn(output_col, F.lit(None))
    for group_id in group_ids:
        joined = df.join(group_stats, group_id == F.col("_group"), "left")
        df = joined.withColumn(output_col, F.coalesce(output_col, "_statistic")).drop(
            "_group", "_statistic"
        )
    return df


def _group_id(level_index: int, key_cols: Sequence[str]) -> Column:
    """Hash the level index and key columns. Null indicators are included because ``xxhash64`` skips nulls."""
    return F.xxhash64(F.lit(level_index), *map(F.isnull, key_cols), *key_cols)
