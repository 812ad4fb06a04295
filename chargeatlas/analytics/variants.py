"""Balance variants under alternative rules and assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.energy import (
    KWH_TYPE,
    fleet_kwh,
    kwh_or_zero,
    output_kwh,
    vehicle_rates,
)
from chargeatlas.models.balance import (
    DEMAND_KWH,
    GAP_KWH,
    RATIO,
    SUPPLY_KWH,
    Balance,
    gap_and_ratio,
)
from chargeatlas.operators.frames import named
from chargeatlas.operators.joins import broadcast_if_small, get_shuffle_partitions
from chargeatlas.operators.monthly import explode_months
from chargeatlas.settings import Settings

_REGION_MONTH_KEYS = ["tla_name", "month_date"]


def _sum_by_region_month(df: DataFrame, measure: str, alias: str) -> DataFrame:
    return df.groupBy(F.upper("tla_name").alias("tla_name"), "month_date").agg(
        F.sum(measure).alias(alias)
    )


def compare_with_corrected_supply(
    balance: DataFrame, corrected_supply: DataFrame
) -> DataFrame:
    """Join each balance row to the corrected supply and compute the resulting gap and ratio."""
    corrected_kwh = kwh_or_zero(F.col("corrected_kwh"))
    measures = gap_and_ratio(corrected_kwh, F.col(DEMAND_KWH))
    return balance.join(
        _sum_by_region_month(corrected_supply, SUPPLY_KWH, "corrected_kwh"),
        _REGION_MONTH_KEYS,
        "left",
    ).select(
        *_REGION_MONTH_KEYS,
        DEMAND_KWH,
        SUPPLY_KWH,
        corrected_kwh.alias("corrected_output_kwh"),
        measures[GAP_KWH].alias("corrected_gap_kwh"),
        measures[RATIO].alias("corrected_rate"),
    )


def compare_with_recovered_demand(
    balance: DataFrame, recovered_balance: DataFrame
) -> DataFrame:
    """Join each balance row to the recovered balance and report the additional demand and resulting gap and ratio."""
    recovered = recovered_balance.selectExpr(
        *_REGION_MONTH_KEYS,
        f"{DEMAND_KWH} AS full_kwh",
        f"{GAP_KWH} AS recovered_gap_kwh",
        f"{RATIO} AS recovered_rate",
    )
    demand_delta = (
        (F.col("full_kwh") - F.col(DEMAND_KWH))
        .cast(KWH_TYPE)
        .alias("recovered_demand_kwh")
    )
    return balance.join(recovered, _REGION_MONTH_KEYS).select(
        *_REGION_MONTH_KEYS,
        DEMAND_KWH,
        RATIO,
        demand_delta,
        "recovered_gap_kwh",
        "recovered_rate",
    )


def sweep_scenarios(
    balance: Balance,
    demand: DataFrame,
    capacity: DataFrame,
    scenarios: DataFrame,
    defaults: Settings,
) -> DataFrame:
    """Compute the balance for every scenario. Null scenario parameters fall back to ``defaults``.

    Fleet sizes and kW do not depend on any parameter, so the sources are read once for all scenarios.
    """
    assumptions = {
        name: F.coalesce(name, default)
        for name, default in defaults.assumptions.columns().items()
    }
    bev_rate, phev_rate = vehicle_rates(assumptions)
    hours = F.coalesce("hours_per_day", F.lit(defaults.supply_rules.hours_per_day))
    rates = scenarios.select(
        "scenario_id",
        *named({"bev_rate": bev_rate, "phev_rate": phev_rate, "hours": hours}),
    )
    fleet_counts = F.col("cumulative_bev_count"), F.col("cumulative_phev_count")
    return (
        balance.rows.select(_REGION_MONTH_KEYS)
        .join(
            demand.select(*_REGION_MONTH_KEYS, *fleet_counts),
            _REGION_MONTH_KEYS,
            "left",
        )
        .join(
            _sum_by_region_month(capacity, "operative_kw", "operative_kw"),
            _REGION_MONTH_KEYS,
            "left",
        )
        .repartition(
            get_shuffle_partitions(scenarios.sparkSession), *_REGION_MONTH_KEYS
        )
        .join(broadcast_if_small(explode_months(rates, balance.months)), "month_date")
        .select(
            "scenario_id",
            *_REGION_MONTH_KEYS,
            fleet_kwh(*fleet_counts, (F.col("bev_rate"), F.col("phev_rate"))).alias(
                DEMAND_KWH
            ),
            kwh_or_zero(
                output_kwh(F.col("operative_kw"), F.col("hours"), "month_date")
            ).alias(SUPPLY_KWH),
        )
        .withColumns(gap_and_ratio(F.col(SUPPLY_KWH), F.col(DEMAND_KWH)))
    )
