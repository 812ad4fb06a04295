"""Tables that are updated incrementally from the CDC feeds instead of being rebuilt."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.changes.feeds import CdcTable, Transform, with_vehicle_id
from chargeatlas.models.balance import balance_from_counts
from chargeatlas.models.connectors import connector_dimension
from chargeatlas.models.demand import count_registrations, demand_facts
from chargeatlas.models.stations import (
    deduplicate_documents,
    locate_stations,
    stage_stations,
    with_station_id,
)
from chargeatlas.models.supply import count_openings, supply_facts
from chargeatlas.models.vehicles import ev_dimension, select_evs, stage_vehicles
from chargeatlas.operators.covers import AreaIndex
from chargeatlas.operators.lineage import run_concurrently
from chargeatlas.plans.graph import BALANCE, DIM_CONNECTOR, DIM_EV, Models
from chargeatlas.settings import Assumptions
from chargeatlas.sources.keyed import KeyedTable
from chargeatlas.sources.store import TableStore
from chargeatlas.sources.tables import REGISTER_COLUMNS


def create_vehicle_cdc_table(
    store: TableStore, name: str, transform: Transform, settings: object = None
) -> CdcTable:
    """Create a CDC table derived from vehicle register rows, keyed by ``vehicle_id``."""
    return CdcTable(
        KeyedTable(store, name, ["vehicle_id"]), with_vehicle_id, transform, settings
    )


def create_station_cdc_table(
    store: TableStore, name: str, transform: Transform, settings: object = None
) -> CdcTable:
    """Create a CDC table derived from station documents, keyed by ``station_id``."""
    return CdcTable(
        KeyedTable(store, name, ["station_id"], sorted_by="station_id"),
        with_station_id,
        transform,
        settings,
    )


def current_register(store: TableStore) -> CdcTable:
    """Return the CDC table of raw register rows, each with the ID of its last applied change."""

    def transform(df: DataFrame) -> DataFrame:
        return with_vehicle_id(
            df.select(*REGISTER_COLUMNS, F.col("change_id").alias("last_change_id"))
        )

    return create_vehicle_cdc_table(store, "current_register", transform)


def current_documents(store: TableStore) -> CdcTable:
    """Return the CDC table of raw station documents, each with the ID of its last applied change."""

    def transform(df: DataFrame) -> DataFrame:
        return with_station_id(
            df.select("station_cols", F.col("change_id").alias("last_change_id"))
        )

    return create_station_cdc_table(store, "current_station_documents", transform)


def current_ev_dimension(store: TableStore, assumptions: Assumptions) -> CdcTable:
    """Return the EV dimension CDC table. Correcting a vehicle to petrol deletes it; correcting it to a plug-in inserts it."""

    def transform(df: DataFrame) -> DataFrame:
        return ev_dimension(select_evs(stage_vehicles(df)), assumptions)

    return create_vehicle_cdc_table(store, f"current_{DIM_EV}", transform, assumptions)


def current_connector_dimension(store: TableStore, region_index: AreaIndex) -> CdcTable:
    """Return the connector dimension CDC table. A change replaces all of the station's connector groups."""

    def transform(df: DataFrame) -> DataFrame:
        return connector_dimension(
            locate_stations(
                stage_stations(df, details=["station_global_id"]), region_index
            )
        )

    return create_station_cdc_table(store, f"current_{DIM_CONNECTOR}", transform)


class IncrementalBalance:
    """Incrementally maintained balance table, equivalent to a full rebuild from the merged sources.

    Stores narrow vehicle and station fact tables, plus a small aggregate of each. Every batch adjusts
    the aggregates by the rows it inserts and replaces, which restates all affected months.
    """

    def __init__(self, store: TableStore, models: Models) -> None:
        self._models = models
        self._vehicles = create_vehicle_cdc_table(
            store, "current_demand_facts", lambda df: demand_facts(stage_vehicles(df))
        )
        self._stations = create_station_cdc_table(
            store,
            "current_supply_facts",
            self._supply_facts,
            models.settings.supply_rules,
        )
        self._balance = KeyedTable(store, f"current_{BALANCE}", ["rate_sk"])

    def start(self) -> None:
        """Initialise the balance from the snapshots, unless an earlier run already did."""
        self.apply(vehicle_changes=None, station_changes=None)

    def apply(
        self, vehicle_changes: DataFrame | None, station_changes: DataFrame | None
    ) -> None:
        """Merge a batch from either or both feeds and upsert the affected balance rows."""
        sources = self._models.sources
        registrations_df, openings_df = run_concurrently(
            sources.spark,
            lambda: _update_and_aggregate_facts(
                self._vehicles,
                lambda: sources.vehicles,
                vehicle_changes,
                count_registrations,
            ),
            lambda: _update_and_aggregate_facts(
                self._stations, self._station_snapshot, station_changes, count_openings
            ),
        )
        balance = balance_from_counts(
            self._models.regions, registrations_df, openings_df, self._models.settings
        )
        self._balance.synchronise(balance.rows)

    def read(self) -> DataFrame:
        return self._balance.read()

    def _station_snapshot(self) -> DataFrame:
        documents_df = self._models.sources.stations
        return (
            deduplicate_documents(documents_df)
            if self._models.settings.supply_rules.count_once
            else documents_df
        )

    def _supply_facts(self, documents_df: DataFrame) -> DataFrame:
        located_df = locate_stations(
            stage_stations(documents_df, details=()), self._models.region_index
        )
        return supply_facts(located_df, self._models.settings.supply_rules)


def _update_and_aggregate_facts(
    facts: CdcTable,
    load_snapshot: Callable[[], DataFrame],
    batch_df: DataFrame | None,
    aggregate: Transform,
) -> DataFrame:
    """Update the supply or demand fact table and return its totals per region and month."""
    facts.start_from(load_snapshot)
    if batch_df is not None:
        facts.merge(batch_df)
    return facts.table.refresh_totals(
        f"{facts.table.name}_by_month", aggregate, ["tla_name", "month_date"]
    )
