"""The month dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.functions.months import MonthRange, days_in_month
from chargeatlas.operators.monthly import generate_months


def build_month_dimension(spark: SparkSession, calendar: MonthRange) -> DataFrame:
    """Build one row per calendar month, with attributes for grouping and labelling in reports."""
    year = F.year("month_date").cast("long")
    month = F.month("month_date").cast("long")
    return generate_months(spark, calendar).withColumns(
        {
            "month_end_date": F.last_day("month_date"),
            "month_key": year * 100 + month,
            "year_number": year,
            "month_number": month,
            "month_name_short": F.monthname("month_date"),
            "day_in_month": days_in_month("month_date").cast("long"),
        }
    )
