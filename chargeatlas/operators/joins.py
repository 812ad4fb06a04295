"""Size-aware broadcast joins and salted joins for large or skewed inputs."""

from __future__ import annotations

import math
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from chargeatlas.operators.lineage import materialise_with_metrics

BROADCAST_LIMIT_SETTING = "spark.chargeatlas.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_SLOT_BYTES = 8
_HASH_ENTRY_BYTES = 24


def _size_in_bytes(column_path: str, data_type: DataType, depth: int = 0) -> str:
    """Build a SQL expression that estimates the in-memory size of a value."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"coalesce(octet_length({column_path}), 0)"
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _size_in_bytes(f"{column_path}.`{field.name}`", field.dataType, depth)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_size = _size_in_bytes(f"item{depth}", data_type.elementType, depth + 1)
        payload_size = f"coalesce(aggregate({column_path}, 0L, (total, item{depth}) -> total + ({element_size})), 0)"
    else:
        return str(_SLOT_BYTES)
    return f"{_SLOT_BYTES} + {payload_size}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy shuffles, which Spark would otherwise size by data volume."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def estimate_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a task count that uses every core and keeps each task's share within ``max_per_task``."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / max_per_task)
    )


def max_broadcast_rows(spark: SparkSession, numbers_per_row: int) -> int:
    """Return how many rows of ``numbers_per_row`` numeric values fit within the broadcast limit."""
    return _broadcast_limit(spark) // (
        _HASH_ENTRY_BYTES + numbers_per_row * _SLOT_BYTES
    )


def _broadcast_limit(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise the lookup side of a join, and broadcast it only if its measured size is within the limit.

    Above the limit, fall back to a sort-merge join. Because this side is read from a checkpoint rather
    than directly from an aggregation, adaptive query execution can still handle skew on the other side.
    """
    materialised_df, is_small, _ = materialise_with_size_check(df)
    return materialised_df.hint("broadcast" if is_small else "merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_semi"],
    uses: str,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join to a lookup table with one row per key, salting hot keys.

    ``uses`` names the lookup column that holds each key's row count in ``df``. A small lookup is broadcast
    if ``may_broadcast`` is set. Otherwise each key gets salt buckets in proportion to its row count, and null
    keys are salted too. The salt is derived from the input partition ID, so even identical rows are distributed.
    """
    materialised_df, is_small, metrics = materialise_with_size_check(
        lookup_df, total=F.sum(uses)
    )
    if is_small and may_broadcast:
        return df.join(F.broadcast(materialised_df), key, how)
    max_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salt_count = F.ceil(F.col(uses) / (metrics["total"] or 1) * max_salts)
    # Fewer than max_salts keys can each hold more than 1 / max_salts of the rows, which bounds this broadcast.
    hot_keys = F.broadcast(
        materialised_df.filter(salt_count > 1).select(key, salt_count.alias("_lanes"))
    )
    row_salt_count = F.when(F.isnull(key), max_salts).otherwise(
        F.coalesce("_lanes", F.lit(1))
    )
    salted_df = (
        df.join(hot_keys, key, "left")
        .withColumn("_lane", F.spark_partition_id() % row_salt_count)
        .drop("_lanes")
    )
    replicated_df = materialised_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_lane"], how).drop(
        "_lane"
    )


def materialise_with_size_check(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, bool, dict[str, Any]]:
    """Return the materialised DataFrame, whether it fits within the broadcast limit, and the observed metrics."""
    row_bytes = " + ".join(
        _size_in_bytes(f"`{field.name}`", field.dataType) for field in df.schema
    )
    total_bytes = F.expr(f"coalesce(sum({_HASH_ENTRY_BYTES} + {row_bytes}), 0)")
    materialised_df, metrics = materialise_with_metrics(
        df, size=total_bytes, **aggregates
    )
    return (
        materialised_df,
        metrics["size"] <= _broadcast_limit(df.sparkSession),
        metrics,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: Literal["inner", "left"],
    spread_by: str,
    rows_per_lane: int = 128,
    repeated_keys: DataFrame | None = None,
    least_tasks: int = 1,
) -> DataFrame:
    """Run a many-to-many join, salting hot keys to distribute their output across tasks.

    A key gets one salt bucket per ``rows_per_lane`` right rows. Left rows are salted by a hash of their
    ``spread_by`` column and right rows are replicated to every bucket, so the result matches an unsalted
    join. ``right`` is read twice and should be materialised, unless the caller passes ``repeated_keys``
    with a precomputed ``count`` per key, prepared with ``broadcast_if_small``.
    """
    num_partitions = max(get_shuffle_partitions(left.sparkSession), least_tasks)
    is_hot = F.isnotnull(key) & (F.col("count") > rows_per_lane)
    if repeated_keys is None:
        repeated_keys = broadcast_if_small(right.groupBy(key).count().filter(is_hot))
    hot_keys = repeated_keys.filter(is_hot).select(
        key,
        F.least(
            F.ceil(F.col("count") / rows_per_lane), F.lit(4 * num_partitions)
        ).alias("_lanes"),
    )
    salt_count = F.coalesce("_lanes", F.lit(1))
    # Null keys never match, so they can take any salt.
    salt = F.pmod(
        F.xxhash64(spread_by),
        F.when(F.isnull(key), 4 * num_partitions).otherwise(salt_count),
    )
    salted_df = left.join(hot_keys, key, "left").withColumn("_lane", salt)
    replicated_df = right.join(hot_keys, key, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    salted_df, replicated_df = (
        df.drop("_lanes").repartition(num_partitions, key, "_lane")
        for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_lane"], how).drop(
        "_lane"
    )
