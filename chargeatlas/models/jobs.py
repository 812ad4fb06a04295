"""Jobs that each build one model from the Parquet tables in the ``source`` folder.

Jobs that write a table put it under ``target``, which defaults to a new subfolder of the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.models.demand import monthly_demand, estimate_vehicle_demand
from chargeatlas.models.profiles import (
    RejectedDocumentsError,
    build_operative_profiles,
    parse_strict,
)
from chargeatlas.models.stations import DIMENSION_COLUMNS
from chargeatlas.models.supply import expand_connector_months
from chargeatlas.operators.lineage import run_concurrently
from chargeatlas.operators.monthly import month_span
from chargeatlas.operators.ordering import number_rows
from chargeatlas.plans.catalog import DEFAULT_SCHEMA, Schema, publish_table
from chargeatlas.plans.graph import BALANCE, DIM_CONNECTOR, DIM_EV, FACT, Models
from chargeatlas.settings import Settings
from chargeatlas.sources.store import TableStore
from chargeatlas.sources.tables import Sources


def _publish(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    return publish_table(store, store.draft(table, df))


def stg_vehicle_register(spark: SparkSession, source: str) -> DataFrame:
    """Cast and normalise the vehicle register columns, and derive each registration month."""
    return Models.over(spark, source).vehicles


def stg_charging_stations(spark: SparkSession, source: str) -> DataFrame:
    """Parse the station JSON documents permissively into typed columns."""
    return Models.over(spark, source).stations


def stg_tla_boundaries(spark: SparkSession, source: str) -> DataFrame:
    """Clean region names, build their join key and flag invalid geometry."""
    return Models.over(spark, source).boundaries


def strict_station_profiles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fail_on_rejects: bool = False,
) -> DataFrame:
    """Build profiles of stations with operative connector groups, quarantining documents that fail type conversion."""
    accepted, rejected = parse_strict(Sources.in_folder(spark, source).stations)
    store = TableStore.at(spark, target)
    quarantined = store.write("rejected_station_profiles", rejected)
    if fail_on_rejects and (count := quarantined.count()):
        raise RejectedDocumentsError(
            f"{count} documents were rejected; see rejected_station_profiles in {store.root}"
        )
    return build_operative_profiles(accepted)


def plug_in_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """Filter the register to battery electric and plug-in hybrid vehicles."""
    return Models.over(spark, source).evs


def connector_groups(spark: SparkSession, source: str) -> DataFrame:
    """Explode each station's connector list into one typed row per group."""
    return Models.over(spark, source).connectors


def connector_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Flag each connector group's status as operative, inoperative or unknown."""
    return Models.over(spark, source).connector_statuses


def station_regions(spark: SparkSession, source: str) -> DataFrame:
    """Spatially join each station to the regions whose boundaries cover it."""
    return Models.over(spark, source).station_regions


def matched_stations(spark: SparkSession, source: str) -> DataFrame:
    """Return the stations matched to a region that has a region code."""
    return Models.over(spark, source).matched_stations


def regional_supply(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compute station counts, operative connector group counts and theoretical kWh per region and month."""
    return Models.over(spark, source, settings).supply.orderBy("tla_name", "month_date")


def regional_demand(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compute new and cumulative plug-in counts and kWh demand per region and month. Needs no boundary data."""
    models = Models.over(spark, source, settings)
    registrations, station_months = run_concurrently(
        spark,
        lambda: models.registrations,
        lambda: month_span(models.stations, "first_operational_month"),
    )
    months = models.register_months.overlap(station_months)
    return monthly_demand(registrations, months, models.settings).orderBy(
        "tla_name", "month_date"
    )


def regional_balance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Write demand, supply, their gap and their ratio per official region and month."""
    balance = Models.over(spark, source, settings).balance
    return _publish(TableStore.at(spark, target), BALANCE, balance.rows).orderBy(
        "tla_name", "month_date"
    )


def fct_mismatch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Run the main job: write the balance table and publish a view of its supply-to-demand ratios, highest first."""
    models = Models.over(spark, source, settings)
    catalog = Schema(TableStore.at(spark, target), schema)
    run_concurrently(
        spark,
        lambda: _publish(catalog.store, BALANCE, models.balance.rows),
        lambda: catalog.store.write(
            "region_names", models.boundaries.select("tla_name_key", "tla_name")
        ),
    )
    return catalog.register(
        [BALANCE],
        catalog.fact(f"({catalog.snapshot('region_names')})", models.settings),
    )[FACT]


def dim_ev(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Write the plug-in vehicle dimension, including each vehicle's assumed battery capacity."""
    return _publish(
        TableStore.at(spark, target),
        DIM_EV,
        Models.over(spark, source, settings).ev_dimension,
    )


def dim_connector(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the connector group dimension, including each group's surrogate key and region."""
    return _publish(
        TableStore.at(spark, target),
        DIM_CONNECTOR,
        Models.over(spark, source).connector_dimension,
    )


def dim_charging_station(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the station dimension: one row per station, with a single region and its operative power."""
    stations = Models.over(spark, source).located_unique_stations
    return TableStore.at(spark, target).write(
        "dim_charging_station", stations.select(*DIMENSION_COLUMNS)
    )


def per_vehicle_demand(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate each plug-in vehicle's monthly battery-side and charger-side demand."""
    models = Models.over(spark, source, settings)
    return estimate_vehicle_demand(models.evs, models.settings.assumptions)


def active_connector_months(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Expand each connector group to one row per calendar month since it became operational."""
    models = Models.over(spark, source, settings)
    return expand_connector_months(
        models.connectors, models.settings.calendar, models.settings.supply_rules
    )


def numbered_fleet(spark: SparkSession, source: str) -> DataFrame:
    """Sort the plug-in fleet by region and month, and assign zero-based global and per-region row numbers."""
    sort_cols = ["tla_name", "first_registration_month_date", "vehicle_id", "ev_type"]
    return number_rows(
        Models.over(spark, source).evs.select(*sort_cols),
        sort_cols,
        "ordinal",
        "region_ordinal",
    )
