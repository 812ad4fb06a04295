"""Stage the vehicle register and derive the plug-in EV models from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.months import month_from_parts
from chargeatlas.functions.parsing import to_whole_number
from chargeatlas.functions.text import canonical
from chargeatlas.settings import Assumptions

BEV, PHEV = EV_TYPES = ("BEV", "PHEV")
# The register's motive_power values for plug-in vehicles: battery electric and plug-in hybrid.
BATTERY_POWER, HYBRID_POWER = PLUG_IN_POWERS = ("ELECTRIC", "PLUGIN PETROL HYBRID")


def vehicle_id() -> Column:
    """Parse the vehicle id from a raw register row."""
    return to_whole_number(F.col("objectid"))


def ev_type() -> Column:
    """Map a staged row's ``motive_power`` to BEV or PHEV, or null for any other vehicle."""
    return F.create_map(*map(F.lit, (BATTERY_POWER, BEV, HYBRID_POWER, PHEV)))[
        F.col("motive_power")
    ]


def count_ev_type(label: str) -> Column:
    """Return an aggregate expression that counts the rows whose ``ev_type`` equals ``label``."""
    return F.count_if(F.col("ev_type") == label)


def by_ev_type(bev_value: Column, phev_value: Column) -> Column:
    """Return ``phev_value`` if the row's ``ev_type`` is PHEV, otherwise ``bev_value``."""
    return F.when(F.col("ev_type") == PHEV, phev_value).otherwise(bev_value)


def stage_vehicles(
    register_df: DataFrame, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Cast and normalise the register columns and derive the registration month. No rows are dropped."""
    typed_df = register_df.select(
        *keep,
        vehicle_id().alias("vehicle_id"),
        canonical("tla").alias("district_name"),
        canonical("motive_power").alias("motive_power"),
        to_whole_number(F.col("first_nz_registration_year")).alias(
            "first_registration_year"
        ),
        to_whole_number(F.col("first_nz_registration_month")).alias(
            "first_registration_month"
        ),
        F.col("make").alias("vehicle_make"),
        F.col("model").alias("vehicle_model"),
        "vehicle_type",
        "vehicle_usage",
    )
    month = month_from_parts(
        F.col("first_registration_year"), F.col("first_registration_month")
    )
    return typed_df.withColumn("first_registration_month_date", month)


def select_evs(vehicles_df: DataFrame) -> DataFrame:
    """Filter the staged register to battery electric and plug-in hybrid vehicles, and add ``ev_type``."""
    return vehicles_df.filter(F.col("motive_power").isin(*PLUG_IN_POWERS)).select(
        "vehicle_id",
        F.col("district_name").alias("tla_name"),
        "first_registration_month_date",
        "motive_power",
        ev_type().alias("ev_type"),
        "vehicle_make",
        "vehicle_model",
        "vehicle_type",
        "vehicle_usage",
    )


def capacity_factor(assumption_columns: dict[str, Column]) -> Column:
    """Return a vehicle's battery capacity as a fraction of a BEV's."""
    return by_ev_type(F.lit(1), assumption_columns["phev_capacity_factor"]).cast(
        "decimal(10,4)"
    )


def ev_dimension(evs_df: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Build the EV dimension: plug-in vehicles with a non-null id and their assumed battery capacity."""
    assumption_columns = assumptions.columns()
    assumption_names = (
        "bev_battery_capacity_kwh",
        "phev_capacity_factor",
        "monthly_distance_km",
        "range_per_charge_km",
    )
    factor = capacity_factor(assumption_columns)
    return evs_df.filter(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id",
        "ev_type",
        "tla_name",
        "first_registration_month_date",
        F.year("first_registration_month_date")
        .cast("long")
        .alias("first_registration_year"),
        F.month("first_registration_month_date")
        .cast("long")
        .alias("first_registration_month"),
        *(
            assumption_columns[name].alias(f"assumed_{name}")
            for name in assumption_names
        ),
        factor.alias("vehicle_capacity_factor"),
        (assumption_columns["bev_battery_capacity_kwh"] * factor)
        .cast("decimal(10,2)")
        .alias("assumed_battery_capacity_kwh"),
    )
