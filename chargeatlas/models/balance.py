"""Supply and demand balance per official region and month, and the fact view derived from it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.energy import KWH_TYPE, kwh_or_zero, supply_ratio
from chargeatlas.functions.months import MonthRange
from chargeatlas.functions.text import surrogate_key
from chargeatlas.models.demand import monthly_demand
from chargeatlas.models.supply import monthly_capacity, monthly_supply
from chargeatlas.operators.frames import named, union_all
from chargeatlas.operators.lineage import materialise_with_metrics
from chargeatlas.operators.monthly import explode_months, month_span
from chargeatlas.settings import Settings

DEMAND_KWH = "estimated_ev_demand_kwh"
SUPPLY_KWH = "monthly_theoretical_output_kwh"
GAP_KWH = "supply_demand_gap_kwh"
RATIO = "connector_output_to_ev_input_rate"


class Balance(NamedTuple):
    """One row per official region and month in ``months``. The rows are materialised and cheap to reread."""

    rows: DataFrame
    months: MonthRange


def gap_and_ratio(supply_kwh: Column, demand_kwh: Column) -> dict[str, Column]:
    """Return the gap and ratio expressions, keyed by column name. A negative gap is a supply shortfall."""
    return {
        GAP_KWH: (supply_kwh - demand_kwh).try_cast(KWH_TYPE),
        RATIO: supply_ratio(supply_kwh, demand_kwh),
    }


def compare_supply_and_demand(
    regions: DataFrame, demand: DataFrame, supply: DataFrame, calendar: MonthRange
) -> Balance:
    """Compare supply and demand per official region, over the months that both cover.

    Both inputs are unioned with a region-month grid and aggregated, which takes one shuffle and no join.
    Region names are upper-cased for matching; rows that match no official region key are dropped.
    """

    def tag_source(df: DataFrame, measure: str, flag: str) -> DataFrame:
        return df.select(
            F.upper("tla_name").alias("tla_name"),
            "month_date",
            measure,
            F.lit(True).alias(flag),
        )

    flags = ("is_official", "has_demand", "has_supply")
    grid = explode_months(
        regions.select("tla_name", F.lit(True).alias("is_official")), calendar
    )
    totals, month_bounds = materialise_with_metrics(
        union_all(
            [
                grid,
                tag_source(demand, DEMAND_KWH, "has_demand"),
                tag_source(supply, SUPPLY_KWH, "has_supply"),
            ]
        )
        .groupBy("tla_name", "month_date")
        .agg(
            *(
                kwh_or_zero(F.sum(measure)).alias(measure)
                for measure in (DEMAND_KWH, SUPPLY_KWH)
            ),
            *(F.max(flag).alias(flag) for flag in flags),
        ),
        **{
            f"first_{flag}": F.min(F.when(F.col(flag), F.col("month_date")))
            for flag in flags
        },
        **{
            f"last_{flag}": F.max(F.when(F.col(flag), F.col("month_date")))
            for flag in flags
        },
    )
    months = calendar
    for flag in flags:
        months = months.overlap(
            MonthRange(month_bounds[f"first_{flag}"], month_bounds[f"last_{flag}"])
        )
    balance_df = totals.filter(
        F.col("is_official") & months.contains(F.col("month_date"))
    ).select(
        surrogate_key("tla_name", F.col("month_date").cast("string")).alias("rate_sk"),
        "tla_name",
        "month_date",
        DEMAND_KWH,
        SUPPLY_KWH,
        *named(gap_and_ratio(F.col(SUPPLY_KWH), F.col(DEMAND_KWH))),
    )
    return Balance(balance_df, months)


def balance_from_counts(
    regions: DataFrame,
    registrations: DataFrame,
    openings: DataFrame,
    settings: Settings,
) -> Balance:
    """Compute the balance from the two small aggregate tables that incremental and streaming jobs maintain."""
    demand = monthly_demand(
        registrations, month_span(registrations).overlap(month_span(openings)), settings
    )
    supply = monthly_supply(
        monthly_capacity(openings, settings.calendar), settings.supply_rules
    )
    return compare_supply_and_demand(regions, demand, supply, settings.calendar)


def mismatch_fact_sql(balance: str, boundaries: str, calendar: MonthRange) -> str:
    """Build the query that left-joins balance rows to all boundary rows of their region, highest ratio first.

    Returns SQL over two named relations so that it can be registered as a catalog view.
    """
    is_in_calendar = (
        f"month_date BETWEEN DATE '{calendar.first}' AND DATE '{calendar.last}'"
        if calendar
        else "false"
    )
    return f"""
        SELECT rate_sk, balance.tla_name, month_date, {RATIO}, boundary.tla_name AS tla_display_name,
            CASE WHEN {is_in_calendar} THEN month_date END AS calendar_month_date
        FROM {balance} AS balance LEFT JOIN {boundaries} AS boundary ON boundary.tla_name_key = balance.tla_name
        ORDER BY {RATIO} DESC NULLS LAST, balance.tla_name, month_date"""
