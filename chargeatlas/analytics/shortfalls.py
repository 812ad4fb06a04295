"""Balance reports: rollups, rankings and supply shortfall periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.analytics.labels import ALL
from chargeatlas.functions.decimals import (
    safe_divide,
    to_unscaled_integer,
    integer_divide,
)
from chargeatlas.functions.energy import KWH_TYPE, output_kwh
from chargeatlas.functions.months import month_index
from chargeatlas.models.balance import DEMAND_KWH, GAP_KWH, RATIO, SUPPLY_KWH, Balance
from chargeatlas.operators.frames import union_all
from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.settings import FAST_CHARGER_KW, SupplyRules


def fast_charger_kwh(rules: SupplyRules) -> Column:
    """Return the kWh that one additional fast charger supplies in the row's month."""
    return output_kwh(F.lit(FAST_CHARGER_KW), rules.hours_per_day, "month_date")


def _total(measure: Column | str) -> Column:
    return F.sum(measure).try_cast(KWH_TYPE)


def roll_up_balance(balance: DataFrame) -> DataFrame:
    """Compute totals and year-over-year growth by region and year. Subtotal rows use region ``all`` or year 0."""
    year_window = Window.partitionBy("tla_name").orderBy("year_number")

    def compute_yoy_growth(measure: str) -> Column:
        monthly_mean = safe_divide(F.col(measure), F.col("region_months"))
        is_consecutive_year = (
            F.lag("year_number").over(year_window) == F.col("year_number") - 1
        )
        return F.when(
            is_consecutive_year,
            F.try_divide(monthly_mean, F.lag(monthly_mean).over(year_window)),
        )

    return (
        balance.withColumn("year_number", F.year("month_date").cast("long"))
        .cube("tla_name", "year_number")
        .agg(
            F.count("*").alias("region_months"),
            F.count_if(F.col(GAP_KWH) < 0).alias("shortfall_months"),
            _total(DEMAND_KWH).alias("demand_kwh"),
            _total(SUPPLY_KWH).alias("supply_kwh"),
        )
        .withColumns(
            {
                "supply_ratio": safe_divide(F.col("supply_kwh"), F.col("demand_kwh")),
                "demand_growth_factor": compute_yoy_growth("demand_kwh"),
                "supply_growth_factor": compute_yoy_growth("supply_kwh"),
            }
        )
        .fillna({"tla_name": ALL, "year_number": 0})
    )


def rank_worst_served_regions(
    balance: DataFrame, rules: SupplyRules, top_n: int
) -> DataFrame:
    """Return each month's regions with the lowest supply ratio and the fast chargers needed to close each gap."""
    rank = F.row_number().over(
        Window.partitionBy("month_date").orderBy(RATIO, GAP_KWH, "tla_name")
    )
    shortfall = to_unscaled_integer(-F.col(GAP_KWH), 2)
    charger_output = to_unscaled_integer(fast_charger_kwh(rules), 2)
    chargers_needed = F.when(
        shortfall > 0, integer_divide(shortfall + charger_output - 1, charger_output)
    ).otherwise(0)
    return (
        balance.filter(F.col(DEMAND_KWH) > 0)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= top_n)
        .select(
            "month_date",
            F.col("rank").cast("long").alias("shortfall_rank"),
            "tla_name",
            RATIO,
            GAP_KWH,
            chargers_needed.cast("long").alias("chargers_needed"),
        )
    )


def find_shortfall_periods(balance: Balance) -> DataFrame:
    """Find periods of consecutive months with a negative gap for each region."""
    # Gaps and islands: the month index minus the row number is constant across consecutive shortfall months.
    period_id = month_index("month_date") - F.row_number().over(
        Window.partitionBy("tla_name").orderBy("month_date")
    )
    return (
        balance.rows.filter(F.col(GAP_KWH) < 0)
        .withColumn("run", period_id)
        .groupBy("tla_name", "run")
        .agg(
            F.min("month_date").alias("start_month"),
            F.max("month_date").alias("end_month"),
            F.count("*").alias("month_count"),
            _total(-F.col(GAP_KWH)).alias("shortfall_kwh"),
            F.min(F.struct(GAP_KWH, "month_date"))["month_date"].alias("worst_month"),
            (F.max("month_date") == balance.months.last_month).alias("is_ongoing"),
        )
        .drop("run")
    )


def pool_with_neighbours(balance: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Sum supply and demand over each region and its neighbours, and flag whether pooling resolves its shortfall."""
    shared_cols = ["month_date", DEMAND_KWH, SUPPLY_KWH]
    region_balance = balance.select(
        "tla_name", *shared_cols, (F.col(GAP_KWH) < 0).alias("is_short")
    )
    neighbour_balance = balance.join(broadcast_if_small(neighbours), "tla_name").select(
        F.col("neighbour").alias("tla_name"), *shared_cols
    )
    demand = _total(DEMAND_KWH)
    supply = _total(SUPPLY_KWH)
    return (
        union_all([region_balance, neighbour_balance])
        .groupBy("tla_name", "month_date")
        .agg(
            (F.count("*") - 1).alias("neighbour_count"),
            demand.alias("pooled_demand_kwh"),
            supply.alias("pooled_supply_kwh"),
            safe_divide(supply, demand).alias("pooled_ratio"),
            (F.max("is_short") & (supply >= demand)).alias("is_relieved"),
        )
    )
