"""Order-dependent operations that avoid moving a whole table, or a whole hot key, into a single task.

Rows are range-partitioned into partitions of similar size, so a hot key spans several of them. Each
partition is processed independently, and the results are combined using small per-partition summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.operators.frames import literal_table
from chargeatlas.operators.joins import broadcast_if_small, get_shuffle_partitions
from chargeatlas.operators.lineage import materialise

# monotonically_increasing_id stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, order_by: Sequence[str], ordinal_col: str, group_ordinal_col: str
) -> DataFrame:
    """Add zero-based row numbers, globally and per value of the first sort column, ascending with nulls last."""
    sort_exprs = [F.asc_nulls_last(name) for name in order_by]
    # Break ties by input partition ID, so that heavily duplicated rows are still spread across partitions.
    unsorted_df = materialise(df.withColumn("_origin", F.spark_partition_id()))
    partitioned_df = materialise(
        unsorted_df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *sort_exprs, "_origin"
        )
        .sortWithinPartitions(*sort_exprs)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id()
            .bitwiseAND(_POSITION_MASK)
            .alias("_position"),
        )
    )
    group_stats = materialise(
        partitioned_df.groupBy("_slice", F.col(order_by[0]).alias("_group")).agg(
            F.count("*").alias("rows"), F.min("_position").alias("_position")
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of data volume.
    partition_sizes = sorted(group_stats.groupBy("_slice").sum("rows").collect())
    start_offsets = accumulate((size for _, size in partition_sizes), initial=0)
    records = [
        {"_slice": partition_id, "_offset": offset}
        for (partition_id, _), offset in zip(partition_sizes, start_offsets)
    ]
    offsets_df = F.broadcast(
        literal_table(df.sparkSession, records, "_slice int, _offset long")
    )
    row_number = F.col("_offset") + F.col("_position")
    group_starts = broadcast_if_small(
        group_stats.join(offsets_df, "_slice")
        .groupBy("_group")
        .agg(F.min(row_number).alias("_start"))
    )
    return (
        partitioned_df.join(offsets_df, "_slice")
        .join(group_starts, F.col(order_by[0]).eqNullSafe(F.col("_group")))
        .select(
            row_number.alias(ordinal_col),
            (row_number - F.col("_start")).alias(group_ordinal_col),
            *df.columns,
        )
    )


def find_runs(
    events_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    state_col: str,
    is_reported: Callable[[Column], Column],
) -> DataFrame:
    """Group each key's consecutive events with the same state into runs (gaps and islands), treating nulls as equal.

    ``order_by`` must be unique within a key. Returns one row per run whose state satisfies ``is_reported``:
    the key, ``run_number`` (counting those runs from 1), the state, ``event_count``, and the
    ``first_event`` of the run and the ``next_event`` after it, as structs of ``order_by`` and ``state_col``.
    """
    partitioned_df = events_df.repartitionByRange(
        get_shuffle_partitions(events_df.sparkSession), key, *order_by
    ).select(
        key,
        F.spark_partition_id().alias("slice"),
        F.struct(*order_by, state_col).alias("event"),
    )
    partial_runs = materialise(
        _runs_within_slices(partitioned_df, key, state_col, is_reported)
    )
    return (
        partial_runs.join(
            broadcast_if_small(_slice_links(partial_runs, key, state_col, is_reported)),
            [key, "slice"],
            "left",
        )
        .filter(is_reported(F.col("first_event")[state_col]))
        .groupBy(
            key,
            (F.col("run_number") + F.coalesce("runs_before", F.lit(0))).alias(
                "run_number"
            ),
        )
        .agg(
            F.sum("event_count").alias("event_count"),
            F.min_by("first_event", "slice").alias("first_event"),
            F.max_by(F.coalesce("next_event", "first_of_next_slice"), "slice").alias(
                "next_event"
            ),
        )
        .withColumn(state_col, F.col("first_event")[state_col])
    )


def _runs_within_slices(
    partitioned_df: DataFrame,
    key: str,
    state_col: str,
    is_reported: Callable[[Column], Column],
) -> DataFrame:
    """Find each key's runs within each partition, ignoring its events in other partitions."""
    window = Window.partitionBy(key, "slice").orderBy("event")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_state = F.col("event")[state_col]
    position = F.col("position")
    run_starts = partitioned_df.select(
        "*",
        F.row_number().over(window).alias("position"),
        F.count("*").over(unbounded_window).alias("slice_size"),
        F.lag(current_state).over(window).alias("previous"),
    ).filter((position == 1) | ~current_state.eqNullSafe(F.col("previous")))
    return run_starts.select(
        key,
        "slice",
        F.count_if(is_reported(current_state))
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("run_number"),
        (
            F.coalesce(F.lead(position).over(window), F.col("slice_size") + 1)
            - position
        ).alias("event_count"),
        F.col("event").alias("first_event"),
        F.lead("event").over(window).alias("next_event"),
    )


def _slice_links(
    partial_runs: DataFrame,
    key: str,
    state_col: str,
    is_reported: Callable[[Column], Column],
) -> DataFrame:
    """For keys that span partitions, return each partition's run number offset and the next partition's first event."""
    window = Window.partitionBy(key).orderBy("slice")
    first_state = F.col("opening")[state_col]
    previous_run = F.lag("closing").over(window)
    is_continued = (
        previous_run.isNotNull()
        & first_state.eqNullSafe(previous_run[state_col])
        & is_reported(first_state)
    )
    run_offset = (
        F.sum("runs").over(window)
        - F.col("runs")
        - F.count_if("is_continued").over(window)
    )
    return (
        partial_runs.groupBy(key, "slice")
        .agg(
            F.min("first_event").alias("opening"),
            F.max("first_event").alias("closing"),
            F.max("run_number").alias("runs"),
        )
        .select(
            "*",
            is_continued.alias("is_continued"),
            F.lead("opening").over(window).alias("first_of_next_slice"),
        )
        .select(key, "slice", run_offset.alias("runs_before"), "first_of_next_slice")
        .filter((F.col("runs_before") != 0) | F.col("first_of_next_slice").isNotNull())
    )
