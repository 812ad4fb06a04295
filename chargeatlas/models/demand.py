"""Charging demand, estimated from the size of the plug-in fleet. Assumes vehicles are never deregistered."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chargeatlas.functions.energy import battery_side_kwh, fleet_kwh, vehicle_rates
from chargeatlas.functions.months import MonthRange
from chargeatlas.models.vehicles import (
    BEV,
    PHEV,
    by_ev_type,
    capacity_factor,
    count_ev_type,
    ev_type,
    select_evs,
)
from chargeatlas.operators.lineage import materialise_table
from chargeatlas.operators.monthly import running_totals
from chargeatlas.settings import Assumptions, Settings

logger = logging.getLogger(__name__)


def estimate_vehicle_demand(evs: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Estimate monthly battery-side and charger-side kWh for each plug-in with a region and registration month."""
    assumption_cols = assumptions.columns()
    battery_kwh = by_ev_type(
        battery_side_kwh(assumption_cols, is_hybrid=False),
        battery_side_kwh(assumption_cols, is_hybrid=True),
    )
    return evs.dropna(subset=["tla_name", "first_registration_month_date"]).select(
        "vehicle_id",
        "tla_name",
        "first_registration_month_date",
        "ev_type",
        capacity_factor(assumption_cols).alias("charging_demand_factor"),
        battery_kwh.alias("battery_side_monthly_demand_kwh"),
        by_ev_type(*vehicle_rates(assumption_cols)).alias(
            "charger_side_monthly_demand_kwh"
        ),
    )


def demand_facts(vehicles: DataFrame) -> DataFrame:
    """Select the staged vehicle columns needed to compute demand. The region is null for non-plug-in vehicles."""
    return vehicles.withColumn("ev_type", ev_type()).select(
        "vehicle_id",
        F.when(F.col("ev_type").isNotNull(), F.col("district_name")).alias("tla_name"),
        F.col("first_registration_month_date").alias("month_date"),
        "ev_type",
    )


def materialise_plug_in_facts(vehicles: DataFrame) -> tuple[DataFrame, MonthRange]:
    """Materialise ``demand_facts`` for plug-ins and compute the month range of all vehicles in the same pass."""
    month = "first_registration_month_date"
    observation = Observation()
    # The observation must see every vehicle, but id and district only need to be parsed for plug-ins.
    masked_df = vehicles.withColumns(
        {
            name: F.when(ev_type().isNotNull(), F.col(name))
            for name in ("vehicle_id", "district_name")
        }
    )
    evs = select_evs(
        masked_df.observe(
            observation, F.min(month).alias("first"), F.max(month).alias("last")
        )
    )
    facts = materialise_table(
        demand_facts(evs.withColumnRenamed("tla_name", "district_name"))
    )
    return facts, MonthRange(**observation.get)


def count_registrations(facts: DataFrame) -> DataFrame:
    """Count registrations per region and month in one pass. The counts are additive across loads.

    Non-plug-in vehicles are counted under a null region because they still affect the register's month range.
    """
    return facts.groupBy("tla_name", "month_date").agg(
        F.count("*").alias("vehicle_count"),
        count_ev_type(BEV).alias("bev_count"),
        count_ev_type(PHEV).alias("phev_count"),
    )


def monthly_demand(
    registrations: DataFrame, shared_months: MonthRange, settings: Settings
) -> DataFrame:
    """Compute new and cumulative plug-in counts and kWh demand per region and month.

    ``registrations`` comes from ``count_registrations``. ``shared_months`` is the range covered by both the register
    and the station openings. It is capped at ``settings.max_demand_months``, with a warning if truncated.
    """
    months = shared_months.head(settings.max_demand_months)
    if months != shared_months:
        logger.warning(
            "Demand stops at %s although the sources share %d months, up to %s. Raise max_demand_months to cover them.",
            months.last,
            len(shared_months),
            shared_months.last,
        )
    assumption_cols = settings.assumptions.columns()
    rates = vehicle_rates(assumption_cols)
    monthly_counts = registrations.dropna(subset=["tla_name", "month_date"])
    bevs = F.col("total_bev_count")
    phevs = F.col("total_phev_count")
    return running_totals(
        monthly_counts, "tla_name", ["bev_count", "phev_count"], months
    ).select(
        "tla_name",
        "month_date",
        F.col("bev_count").alias("new_bev_count"),
        F.col("phev_count").alias("new_phev_count"),
        bevs.alias("cumulative_bev_count"),
        phevs.alias("cumulative_phev_count"),
        (bevs + phevs * assumption_cols["phev_capacity_factor"])
        .cast("decimal(24,4)")
        .alias("cumulative_bev_equivalent_count"),
        fleet_kwh(F.col("bev_count"), F.col("phev_count"), rates).alias(
            "new_ev_demand_kwh"
        ),
        fleet_kwh(bevs, phevs, rates).alias("estimated_ev_demand_kwh"),
        *(value.alias(f"assumed_{name}") for name, value in assumption_cols.items()),
    )
