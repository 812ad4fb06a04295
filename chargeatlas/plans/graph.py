"""Model dependency graph for a single run, bound to its sources and settings."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import cached_property, partial
from operator import attrgetter
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.functions.months import MonthRange
from chargeatlas.models.balance import (
    Balance,
    compare_supply_and_demand,
    mismatch_fact_sql,
)
from chargeatlas.models.boundaries import (
    index_regions,
    get_official_regions,
    stage_boundaries,
)
from chargeatlas.models.calendar import build_month_dimension
from chargeatlas.models.connectors import (
    connector_dimension,
    status_flags,
    unpack_connectors,
)
from chargeatlas.models.demand import (
    count_registrations,
    demand_facts,
    materialise_plug_in_facts,
    monthly_demand,
)
from chargeatlas.models.profiles import select_valid_profiles, build_operative_profiles
from chargeatlas.models.stations import (
    enrich_stations,
    locate_stations,
    filter_matched,
    deduplicate_stations,
    parse_documents,
    stage_stations,
    station_regions,
)
from chargeatlas.models.supply import (
    count_openings,
    monthly_capacity,
    monthly_supply,
    supply_facts,
)
from chargeatlas.models.vehicles import ev_dimension, select_evs, stage_vehicles
from chargeatlas.operators.counting import materialise_splittable
from chargeatlas.operators.covers import AreaIndex
from chargeatlas.operators.lineage import run_concurrently
from chargeatlas.operators.monthly import materialise_with_span
from chargeatlas.settings import Assumptions, Settings, SupplyRules
from chargeatlas.sources.tables import Sources

DIM_EV = "dim_ev"
DIM_CONNECTOR = "dim_connector"
BALANCE = "int_rate_between_ev_input_and_connector_output"
FACT = "fct_mismatch"

# Maps each published model name to the ``Models`` attribute that builds it.
STAGING_MODELS = {
    "stg_vehicle_register": "vehicles",
    "stg_charging_stations": "stations",
    "stg_tla_boundaries": "boundaries",
    "charging_station_10": "station_profiles",
    "matched_stations": "matched_stations",
}
WAREHOUSE_MODELS = STAGING_MODELS | {
    "int_ev_select": "evs",
    "int_month_spine": "months",
    "int_charging_connectors_disassembly": "connectors",
    "int_status_of_connector": "connector_statuses",
    "int_charging_stations_tla": "station_regions",
    "int_count_monthly_output": "supply",
    "int_ev_tla_monthly": "demand",
    BALANCE: "balance.rows",
    DIM_CONNECTOR: "connector_dimension",
    DIM_EV: "ev_dimension",
    "dim_month": "months",
    FACT: "fact",
}


class locked_cached_property(cached_property):
    """A thread-safe cached property: concurrent callers wait for the value instead of recomputing it."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)


class Models:
    """Builds each model on first access and reuses it in all downstream models.

    Row-level models are lazy plans. The monthly models derive from two small aggregates, ``registrations``
    and ``openings``, which are materialised so that each large source is scanned once.
    """

    def __init__(self, sources: Sources, settings: Settings | None = None) -> None:
        self.sources = sources
        self.settings = settings or Settings()

    @classmethod
    def over(
        cls, spark: SparkSession, source: str, settings: Settings | None = None
    ) -> Models:
        """Create the model graph from the Parquet tables in the ``source`` directory."""
        return cls(Sources.in_folder(spark, source), settings)

    def assuming(self, assumptions: Assumptions) -> Models:
        """Return a graph with the same sources and new assumptions, reusing cached assumption-independent results."""
        models = type(self)(
            self.sources, replace(self.settings, assumptions=assumptions)
        )
        reusable_attrs = (
            "_registrations",
            "_openings",
            "_parsed_stations",
            "region_index",
        )
        vars(models).update(
            {name: vars(self)[name] for name in reusable_attrs if name in vars(self)}
        )
        return models

    def named(self, model: str) -> DataFrame:
        """Return a warehouse model by its published name."""
        return attrgetter(WAREHOUSE_MODELS[model])(self)

    def build(self, models: Iterable[str]) -> dict[str, DataFrame]:
        """Build the given warehouse models concurrently and return them keyed by name."""
        names = list(dict.fromkeys(models))
        return dict(
            zip(
                names,
                run_concurrently(
                    self.sources.spark, *(partial(self.named, name) for name in names)
                ),
            )
        )

    @locked_cached_property
    def months(self) -> DataFrame:
        return build_month_dimension(self.sources.spark, self.settings.calendar)

    @locked_cached_property
    def boundaries(self) -> DataFrame:
        return stage_boundaries(self.sources.boundaries)

    @locked_cached_property
    def regions(self) -> DataFrame:
        return get_official_regions(self.boundaries)

    @locked_cached_property
    def region_index(self) -> AreaIndex:
        return index_regions(self.boundaries)

    @locked_cached_property
    def vehicles(self) -> DataFrame:
        return stage_vehicles(self.sources.vehicles)

    @locked_cached_property
    def evs(self) -> DataFrame:
        return select_evs(self.vehicles)

    @locked_cached_property
    def ev_dimension(self) -> DataFrame:
        return ev_dimension(self.evs, self.settings.assumptions)

    @locked_cached_property
    def stations(self) -> DataFrame:
        return stage_stations(self.sources.stations)

    @locked_cached_property
    def located_stations(self) -> DataFrame:
        """All station rows with their covering boundaries and the columns that downstream spatial models need."""
        return self._locate(
            lambda: stage_stations(self.sources.stations, details=["station_global_id"])
        )

    @locked_cached_property
    def station_regions(self) -> DataFrame:
        return station_regions(self.located_stations)

    @locked_cached_property
    def matched_stations(self) -> DataFrame:
        return filter_matched(self.station_regions)

    @locked_cached_property
    def station_profiles(self) -> DataFrame:
        return build_operative_profiles(select_valid_profiles(self._parsed_stations))

    @locked_cached_property
    def unique_stations(self) -> DataFrame:
        """Enriched stations, deduplicated by station id. Does not require the boundaries table."""
        return deduplicate_stations(self._described_stations)

    @locked_cached_property
    def located_unique_stations(self) -> DataFrame:
        """Enriched stations, deduplicated by station id and assigned to a single region."""
        return deduplicate_stations(self._locate(lambda: self._described_stations))

    @locked_cached_property
    def stations_in_regions(self) -> DataFrame:
        """Deduplicated stations that matched a region, which excludes mistyped coordinates."""
        return self.located_unique_stations.dropna(subset="tla_name_key")

    @locked_cached_property
    def connectors(self) -> DataFrame:
        return unpack_connectors(self.stations)

    @locked_cached_property
    def connector_statuses(self) -> DataFrame:
        return status_flags(self.connectors)

    @locked_cached_property
    def connector_dimension(self) -> DataFrame:
        return connector_dimension(self.located_stations)

    @property
    def registrations(self) -> DataFrame:
        return self._registrations[0]

    @property
    def register_months(self) -> MonthRange:
        return self._registrations[1]

    @property
    def openings(self) -> DataFrame:
        return self._openings[0]

    def openings_under(self, rules: SupplyRules) -> DataFrame:
        stations = (
            self.located_unique_stations if rules.count_once else self.located_stations
        )
        return count_openings(supply_facts(stations, rules))

    @locked_cached_property
    def capacity(self) -> DataFrame:
        return monthly_capacity(self.openings, self.settings.calendar)

    @locked_cached_property
    def supply(self) -> DataFrame:
        return monthly_supply(self.capacity, self.settings.supply_rules)

    @locked_cached_property
    def demand(self) -> DataFrame:
        return monthly_demand(
            self.registrations,
            self.register_months.overlap(self._openings[1]),
            self.settings,
        )

    @locked_cached_property
    def balance(self) -> Balance:
        run_concurrently(
            self.sources.spark, lambda: self.registrations, lambda: self.supply
        )
        return compare_supply_and_demand(
            self.regions, self.demand, self.supply, self.settings.calendar
        )

    @locked_cached_property
    def fact(self) -> DataFrame:
        query = mismatch_fact_sql("{balance}", "{boundaries}", self.settings.calendar)
        return self.sources.spark.sql(
            query, balance=self.balance.rows, boundaries=self.boundaries
        )

    @locked_cached_property
    def _registrations(self) -> tuple[DataFrame, MonthRange]:
        return materialise_with_span(count_registrations(demand_facts(self.vehicles)))

    @locked_cached_property
    def _openings(self) -> tuple[DataFrame, MonthRange]:
        return materialise_with_span(self.openings_under(self.settings.supply_rules))

    @locked_cached_property
    def _parsed_stations(self) -> DataFrame:
        return parse_documents(self.sources.stations)

    @locked_cached_property
    def _described_stations(self) -> DataFrame:
        return enrich_stations(self.sources.stations, keep=["station_cols"])

    def _locate(self, build_stations: Callable[[], DataFrame]) -> DataFrame:
        return locate_stations(
            *run_concurrently(
                self.sources.spark, build_stations, lambda: self.region_index
            )
        )


class SharedModels(Models):
    """Graph for multi-model runs: station documents are parsed, spatially joined and materialised once."""

    @locked_cached_property
    def _parsed_stations(self) -> DataFrame:
        parsed = parse_documents(self.sources.stations)
        located = self._locate(lambda: stage_stations(parsed, keep=["document"]))
        return materialise_splittable(
            located.withColumn("row_id", F.monotonically_increasing_id())
        )

    @locked_cached_property
    def located_stations(self) -> DataFrame:
        return self._parsed_stations.drop("document", "row_id")

    @locked_cached_property
    def connector_dimension(self) -> DataFrame:
        return connector_dimension(self._parsed_stations)

    @locked_cached_property
    def stations(self) -> DataFrame:
        return self.located_stations.drop("covering", "tla_name_key")


class ReleaseModels(SharedModels):
    """Graph for building the stored tables together: the EV dimension and the balance share one register scan.

    ``registrations`` counts only plug-in vehicles here; ``register_months`` is still derived from all vehicles.
    """

    @locked_cached_property
    def ev_dimension(self) -> DataFrame:
        facts, _ = self._plug_in_facts
        evs = facts.withColumnRenamed("month_date", "first_registration_month_date")
        return ev_dimension(evs, self.settings.assumptions)

    @locked_cached_property
    def _registrations(self) -> tuple[DataFrame, MonthRange]:
        facts, months = self._plug_in_facts
        return count_registrations(facts), months

    @locked_cached_property
    def _plug_in_facts(self) -> tuple[DataFrame, MonthRange]:
        return materialise_plug_in_facts(self.vehicles)


class ValidationModels(SharedModels):
    """Graph for counting check failures: also scans the register once, pruning free-text columns no check uses."""

    @locked_cached_property
    def vehicles(self) -> DataFrame:
        free_text_columns = (
            "vehicle_make",
            "vehicle_model",
            "vehicle_type",
            "vehicle_usage",
        )
        pruned = materialise_splittable(
            stage_vehicles(self.sources.vehicles).drop(*free_text_columns)
        )
        return pruned.withColumns(
            dict.fromkeys(free_text_columns, F.lit(None).cast("string"))
        )
