"""Jobs that apply the CDC feeds in the ``source`` directory to its snapshots.

The merge jobs process each feed in batches, split by publication date at ``cuts``. Rerunning a job against
the same ``target`` applies only new changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.changes import history, tables
from chargeatlas.changes.feeds import (
    CdcTable,
    split_into_batches,
    compute_timeliness_metrics,
)
from chargeatlas.functions.months import MonthRange
from chargeatlas.plans.graph import Models
from chargeatlas.settings import DEFAULT_CALENDAR, Settings
from chargeatlas.sources.store import TableStore
from chargeatlas.sources.tables import STATION_CHANGES, VEHICLE_CHANGES, Sources

REPORTING_YEAR = 2024
HALF_YEAR_CUTOFFS = (date(REPORTING_YEAR, 7, 1),)
REPORTING_YEAR_SETTINGS = Settings(
    calendar=MonthRange(DEFAULT_CALENDAR.first, date(REPORTING_YEAR, 12, 1))
)


def _apply_change_feed(
    table: CdcTable,
    load_snapshot: Callable[[], DataFrame],
    changes_df: DataFrame,
    cuts: Sequence[date],
) -> DataFrame:
    table.start_from(load_snapshot)
    for batch_df in split_into_batches(changes_df, cuts):
        table.merge(batch_df)
    return table.read()


def vehicle_register_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cuts: Sequence[date] = HALF_YEAR_CUTOFFS,
) -> DataFrame:
    """Merge registrations, updates and deregistrations into the stored vehicle register."""
    sources = Sources.in_folder(spark, source)
    register_table = tables.current_register(TableStore.at(spark, target))
    return _apply_change_feed(
        register_table, lambda: sources.vehicles, sources.vehicle_changes, cuts
    ).drop("vehicle_id")


def station_document_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cuts: Sequence[date] = HALF_YEAR_CUTOFFS,
) -> DataFrame:
    """Merge new, updated and closed stations into the stored station documents."""
    sources = Sources.in_folder(spark, source)
    documents_table = tables.current_documents(TableStore.at(spark, target))
    return _apply_change_feed(
        documents_table, lambda: sources.stations, sources.station_changes, cuts
    )


def dim_ev_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cuts: Sequence[date] = HALF_YEAR_CUTOFFS,
    settings: Settings | None = None,
) -> DataFrame:
    """Upsert the vehicle change feed into the stored EV dimension."""
    models = Models.over(spark, source, settings)
    dimension_table = tables.current_ev_dimension(
        TableStore.at(spark, target), models.settings.assumptions
    )
    return _apply_change_feed(
        dimension_table,
        lambda: models.sources.vehicles,
        models.sources.vehicle_changes,
        cuts,
    )


def dim_connector_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cuts: Sequence[date] = HALF_YEAR_CUTOFFS,
) -> DataFrame:
    """Upsert the station change feed into the stored connector dimension."""
    models = Models.over(spark, source)
    dimension_table = tables.current_connector_dimension(
        TableStore.at(spark, target), models.region_index
    )
    return _apply_change_feed(
        dimension_table,
        lambda: models.sources.stations,
        models.sources.station_changes,
        cuts,
    )


def balance_incremental_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cuts: Sequence[date] = HALF_YEAR_CUTOFFS,
    settings: Settings = REPORTING_YEAR_SETTINGS,
) -> DataFrame:
    """Incrementally refresh the stored balance from both feeds, restating any affected past months."""
    models = Models.over(spark, source, settings)
    balance = tables.IncrementalBalance(TableStore.at(spark, target), models)
    balance.start()
    feeds = (models.sources.vehicle_changes, models.sources.station_changes)
    for vehicle_changes, station_changes in zip(
        *(split_into_batches(feed, cuts) for feed in feeds)
    ):
        balance.apply(vehicle_changes, station_changes)
    return balance.read()


def station_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every version of each station with its validity period (SCD Type 2)."""
    models = Models.over(spark, source)
    history_df = history.build_station_history(
        models.sources.stations, models.sources.station_changes, models.region_index
    )
    return TableStore.at(spark, target).write("station_history", history_df)


def supply_as_of_month(
    spark: SparkSession,
    source: str,
    year: int = REPORTING_YEAR,
    settings: Settings | None = None,
) -> DataFrame:
    """Compute a year's monthly supply from each station's point-in-time status."""
    models = Models.over(spark, source, settings)
    history_df = history.build_station_history(
        models.sources.stations, models.sources.station_changes, models.region_index
    )
    return history.compute_month_end_supply(
        history_df, MonthRange.of_year(year), models.settings.supply_rules
    )


def demand_as_of_month(
    spark: SparkSession,
    source: str,
    year: int = REPORTING_YEAR,
    settings: Settings | None = None,
) -> DataFrame:
    """Compute a year's month-end fleet size and demand, net of deregistrations and moves."""
    models = Models.over(spark, source, settings)
    return history.compute_month_end_demand(
        models.sources.vehicles,
        models.sources.vehicle_changes,
        MonthRange.of_year(year),
        models.settings.assumptions,
    )


def station_uptime(
    spark: SparkSession, source: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute each station's uptime for a year."""
    sources = Sources.in_folder(spark, source)
    return history.compute_yearly_uptime(
        history.build_station_history(sources.stations, sources.station_changes, None),
        year,
    )


def operator_reliability(
    spark: SparkSession, source: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compare operators by the downtime of the stations they operated during a year."""
    sources = Sources.in_folder(spark, source)
    return history.compute_operator_reliability(
        history.build_station_history(sources.stations, sources.station_changes, None),
        year,
    )


def plug_in_migration(spark: SparkSession, source: str) -> DataFrame:
    """Count the plug-in vehicles that moved between each pair of districts."""
    sources = Sources.in_folder(spark, source)
    return history.count_plug_in_moves(sources.vehicles, sources.vehicle_changes)


def feed_timeliness(spark: SparkSession, source: str) -> DataFrame:
    """Report latency and duplicates per feed, showing how long past months remain subject to restatement."""
    sources = Sources.in_folder(spark, source)
    return compute_timeliness_metrics(
        {feed: sources.table(feed) for feed in (VEHICLE_CHANGES, STATION_CHANGES)}
    )
