"""Charger allocation and demand forecasting, starting from the last month of the balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.analytics.shortfalls import fast_charger_kwh
from chargeatlas.functions.decimals import (
    INTEGER_DECIMAL_TYPE,
    safe_divide,
    to_unscaled_integer,
    power_of_ten,
    divide_half_up,
    integer_divide,
)
from chargeatlas.functions.energy import KWH_TYPE
from chargeatlas.functions.months import days_in_month, month_index
from chargeatlas.models.balance import DEMAND_KWH, SUPPLY_KWH, Balance
from chargeatlas.settings import SupplyRules

# Distinct ratios of 24-digit values always differ within the first 48 decimal places.
_DIGITS_PER_STEP, _DIVISION_STEPS = 13, 4


def allocate_chargers(balance: Balance, budget: int, rules: SupplyRules) -> DataFrame:
    """Allocate fast chargers greedily, assigning each to the region with the lowest current supply ratio.

    A region's ratio increases with each charger, so no loop is needed: compute its ratio before each
    additional charger, sort these candidates across regions, and take the lowest ``budget`` rows.
    """
    demand = F.col(DEMAND_KWH)
    supply = F.col(SUPPLY_KWH)
    regions = balance.rows.filter(
        (F.col("month_date") == balance.months.last_month) & (demand > 0)
    )

    def project_supply(count_col: str) -> Column:
        return (supply + F.col(count_col).cast("int") * fast_charger_kwh(rules)).cast(
            KWH_TYPE
        )

    candidates = regions.withColumn(
        "given", F.explode(F.sequence(F.lit(0), F.lit(budget)))
    )
    candidates, sort_keys = _add_quotient_sort_keys(
        candidates,
        to_unscaled_integer(project_supply("given"), 2),
        to_unscaled_integer(demand, 2),
    )
    allocations = (
        candidates.orderBy(*sort_keys, demand.desc(), "tla_name")
        .limit(budget)
        .groupBy("tla_name")
        .count()
    )
    return (
        regions.join(allocations, "tla_name", "left")
        .withColumn("chargers_added", F.zeroifnull("count"))
        .select(
            "tla_name",
            "month_date",
            "chargers_added",
            safe_divide(supply, demand).alias("ratio_before"),
            safe_divide(project_supply("chargers_added"), demand).alias("ratio_after"),
        )
    )


def _add_quotient_sort_keys(
    df: DataFrame, dividend: Column, divisor: Column
) -> tuple[DataFrame, list[str]]:
    """Add exact sort keys for a quotient using long division, avoiding ties caused by floating-point rounding."""
    sort_keys = [f"_digits_{step}" for step in range(_DIVISION_STEPS)]
    df = df.withColumns({"_rest": dividend, "_divisor": divisor})
    scaled_remainder = F.col("_rest") * power_of_ten(_DIGITS_PER_STEP)
    divisor = F.col("_divisor")
    for key in sort_keys:
        df = df.withColumns(
            {
                key: integer_divide(scaled_remainder, divisor),
                "_rest": scaled_remainder % divisor,
            }
        )
    return df, sort_keys


def forecast_demand(balance: Balance, fitted_months: int, horizon: int) -> DataFrame:
    """Forecast demand per region by least-squares linear regression and compare it with constant current capacity."""
    last_month = balance.months.last_month
    month_offset = month_index("month_date") - month_index(last_month)
    forecast = F.col("intercept") + F.col("slope") * F.col("months_ahead")
    supply = divide_half_up(
        to_unscaled_integer(F.col("last_supply"), 2) * days_in_month("month_date"),
        (days_in_month(last_month) * 100).cast(INTEGER_DECIMAL_TYPE),
        2,
    )
    return (
        balance.rows.filter(month_offset > -fitted_months)
        .groupBy("tla_name")
        .agg(
            F.regr_slope(DEMAND_KWH, month_offset).alias("slope"),
            F.regr_intercept(DEMAND_KWH, month_offset).alias("intercept"),
            F.max_by(SUPPLY_KWH, "month_date").alias("last_supply"),
        )
        .filter(F.isnotnull("slope"))
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("month_date", F.add_months(last_month, "months_ahead"))
        .select(
            "tla_name",
            "month_date",
            F.col("months_ahead").cast("long").alias("months_ahead"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_demand_kwh"),
            supply.try_cast(KWH_TYPE).alias("supply_kwh"),
        )
        .withColumn(
            "is_shortfall", F.col("forecast_demand_kwh") - F.col("supply_kwh") > 0.01
        )
    )
