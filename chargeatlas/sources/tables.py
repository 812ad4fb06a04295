"""Source tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.operators.frames import repartition_if_small
from chargeatlas.settings import ASSUMPTION_SCALES, PARAMETER_DIGITS
from chargeatlas.sources.store import TableStore

VEHICLES = "motor_vehicle_raw"
STATIONS = "charging_station"
BOUNDARIES = "tla_boundaries_raw"
REVISED_BOUNDARIES = "tla_boundaries_revised"
BOUNDARY_EDITIONS = "tla_boundary_editions"
VEHICLE_CHANGES = "motor_vehicle_changes"
STATION_CHANGES = "charging_station_changes"
CORRECTIONS = "station_corrections"
SCENARIOS = "demand_scenarios"

REGISTER_COLUMNS = (
    "objectid",
    "tla",
    "motive_power",
    "first_nz_registration_year",
    "first_nz_registration_month",
    "make",
    "model",
    "vehicle_type",
    "vehicle_usage",
)
_REGISTER_SCHEMA = dict.fromkeys(REGISTER_COLUMNS, "string")
_DOCUMENT_SCHEMA = {"station_cols": "string"}
_BOUNDARY_SCHEMA = dict.fromkeys(
    ("tla_code", "tla_name", "tla_name_ascii", "boundary_year", "boundary_wkt"),
    "string",
)
_CHANGE_SCHEMA = {
    "change_id": "long",
    "change_type": "string",
    "changed_at": "timestamp_ntz",
    "published_at": "timestamp_ntz",
}

SCHEMAS: dict[str, dict[str, str]] = {
    VEHICLES: _REGISTER_SCHEMA,
    STATIONS: _DOCUMENT_SCHEMA,
    BOUNDARIES: _BOUNDARY_SCHEMA,
    REVISED_BOUNDARIES: _BOUNDARY_SCHEMA,
    BOUNDARY_EDITIONS: {"edition": "string"} | _BOUNDARY_SCHEMA,
    VEHICLE_CHANGES: _CHANGE_SCHEMA | _REGISTER_SCHEMA,
    STATION_CHANGES: _CHANGE_SCHEMA | _DOCUMENT_SCHEMA,
    CORRECTIONS: {
        "correction_id": "long",
        **dict.fromkeys(("objectid", "field_name", "old_value", "new_value"), "string"),
    },
    SCENARIOS: {
        "scenario_id": "long",
        "scenario_name": "string",
        **{
            name: f"decimal({PARAMETER_DIGITS},{scale})"
            for name, scale in ASSUMPTION_SCALES.items()
        },
        "hours_per_day": f"decimal({PARAMETER_DIGITS},2)",
    },
}


class SourceError(ValueError):
    """Raised when a source does not have the expected schema or layout."""


def declared_schema(table: str) -> str:
    """Return a source table's schema as a DDL string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in SCHEMAS[table].items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns and cast them to their declared types. Fail fast if any are missing."""
    input_cols = {name.lower() for name in df.columns}
    if missing_cols := [name for name in SCHEMAS[table] if name not in input_cols]:
        raise SourceError(f"{table} lacks the columns {missing_cols}")
    return df.selectExpr(
        *(
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in SCHEMAS[table].items()
        )
    )


def table_paths(spark: SparkSession, source_dir: str, table: str) -> list[str]:
    """Return the paths of the version published by a file loader, falling back to ``<table>.parquet``."""
    store = TableStore(spark, source_dir)
    version = store.current(table)
    return (
        store.locations(version) if version else [f"{store.location}/{table}.parquet"]
    )


class Sources:
    """The source tables for a run. Tables are loaded lazily, so only those a job reads need to exist."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]) -> None:
        self.spark = spark
        self._load = loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Read sources from a directory of Parquet tables, each a single file or a directory of files."""
        return cls(
            spark,
            lambda table: spark.read.parquet(*table_paths(spark, source_dir, table)),
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Read sources from a database in the session catalog."""
        return cls(spark, lambda table: spark.table(f"{database}.{table}"))

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._load(name), name)
        return self._opened[name]

    @property
    def vehicles(self) -> DataFrame:
        return self.table(VEHICLES)

    @cached_property
    def stations(self) -> DataFrame:
        return repartition_if_small(self.table(STATIONS))

    @property
    def boundaries(self) -> DataFrame:
        return self.table(BOUNDARIES)

    @property
    def revised_boundaries(self) -> DataFrame:
        return self.table(REVISED_BOUNDARIES)

    @property
    def vehicle_changes(self) -> DataFrame:
        return self.table(VEHICLE_CHANGES)

    @cached_property
    def station_changes(self) -> DataFrame:
        return repartition_if_small(self.table(STATION_CHANGES))

    @property
    def corrections(self) -> DataFrame:
        return self.table(CORRECTIONS)

    @property
    def scenarios(self) -> DataFrame:
        return self.table(SCENARIOS)
