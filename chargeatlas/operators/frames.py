"""Helpers for building DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so that Spark does not inline it into downstream filters."""
    return F.explode(F.array(expression))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so expensive work uses every core. Larger scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() * 2 > num_cores else df.repartition(num_cores)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records. Unlike ``createDataFrame``, this needs no Python workers."""
    rows = F.from_json(
        F.lit(json.dumps(list(records), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))
