"""Materialise DataFrames to reliable storage, so they are computed once and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargeatlas.session import scratch_folder, shared_folder


def materialise(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint to the shared folder and return the checkpointed DataFrame."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_table(rows: DataFrame, rows_per_group: int | None = None) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet and read it back.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics. A checkpoint
    keeps its plan's size estimate, which joins multiply: in a loop, that estimate soon has millions of digits.
    ``rows_per_group`` limits the size of row groups, the smallest unit that a task can read.
    """
    path = scratch_folder(rows.sparkSession, "rows")
    write_options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    rows.write.options(**write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialise, df) for df in dfs)
    )


def materialise_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise the rows and evaluate aggregates over them in the same pass."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialised_df, observation.get


def materialise_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the rows and count them in the same pass."""
    materialised_df, metrics = materialise_with_metrics(rows, rows_stored=F.count("*"))
    return materialised_df, metrics["rows_stored"]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool, so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
