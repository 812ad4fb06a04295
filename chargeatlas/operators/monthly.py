"""Monthly time series: date spines, densification and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeatlas.functions.months import MonthRange
from chargeatlas.operators.lineage import materialise_with_metrics


def generate_months(spark: SparkSession, month_range: MonthRange) -> DataFrame:
    """Return one ``month_date`` row per month in the range."""
    return explode_months(spark.range(1, numPartitions=1), month_range).select(
        "month_date"
    )


def month_span(df: DataFrame, month_col: str = "month_date") -> MonthRange:
    """Return the range from the earliest to the latest month in a column."""
    return MonthRange(*df.agg(F.min(month_col), F.max(month_col)).first())


def materialise_with_span(df: DataFrame) -> tuple[DataFrame, MonthRange]:
    """Materialise monthly rows and compute their ``month_span`` in the same pass."""
    materialised_df, bounds = materialise_with_metrics(
        df, first=F.min("month_date"), last=F.max("month_date")
    )
    return materialised_df, MonthRange(**bounds)


def explode_months(df: DataFrame, month_range: MonthRange) -> DataFrame:
    """Explode each row into one row per ``month_date`` in the range, without a join."""
    return df.withColumn("month_date", F.explode(month_range.months()))


def explode_months_since(
    df: DataFrame, start_col: str, month_range: MonthRange
) -> DataFrame:
    """Explode each row into one row per month in the range from ``start_col`` onwards, dropping null starts."""
    return df.filter(F.col(start_col).isNotNull()).withColumn(
        "month_date", F.explode(month_range.months(since=F.col(start_col)))
    )


def running_totals(
    increments_df: DataFrame,
    key: str,
    measures: Sequence[str],
    month_range: MonthRange,
    from_first_step: bool = False,
) -> DataFrame:
    """Convert sparse monthly increments into dense running totals per key, with one shuffle and no join.

    ``increments_df`` has at most one row per key and non-null ``month_date``, so each window is bounded by
    the number of months, regardless of source volume. Each measure keeps its monthly increment and gains
    ``total_<measure>``, which includes all increments before the range. Months before a key's first
    increment are zero-filled, or omitted if ``from_first_step`` is set.
    """
    window = Window.partitionBy(key).orderBy("month_date")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    increment_month = F.col("_step")
    month = F.col("month_date")
    cumulative_df = increments_df.select(
        key,
        *measures,
        month.alias("_step"),
        F.lag("month_date").over(window).isNull().alias("_is_first"),
        F.add_months(F.lead("month_date").over(window), -1).alias("_holds_until"),
        *(
            F.try_sum(measure).over(cumulative_window).alias(f"total_{measure}")
            for measure in measures
        ),
    )
    start_month = (
        increment_month
        if from_first_step
        else F.when(~F.col("_is_first"), increment_month)
    )
    dense_df = cumulative_df.withColumn(
        "month_date", F.explode(month_range.months(start_month, F.col("_holds_until")))
    )
    return dense_df.select(
        key,
        "month_date",
        *(
            F.when(month == increment_month, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
        *(
            F.when(month >= increment_month, F.col(f"total_{name}"))
            .otherwise(0)
            .alias(f"total_{name}")
            for name in measures
        ),
    )
