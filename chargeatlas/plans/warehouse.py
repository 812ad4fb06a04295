"""The published warehouse: three stored tables and fourteen views."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.models.register_views import plug_ins_sql, staged_vehicles_sql
from chargeatlas.operators.frames import literal_table, union_all
from chargeatlas.operators.lineage import run_concurrently
from chargeatlas.plans.catalog import (
    DEFAULT_SCHEMA,
    Schema,
    publish_table,
    select_files_sql,
)
from chargeatlas.plans.graph import (
    BALANCE,
    DIM_CONNECTOR,
    DIM_EV,
    FACT,
    WAREHOUSE_MODELS,
    SharedModels,
)
from chargeatlas.quality.checks import find_violations, find_offending_rows, summarise
from chargeatlas.quality.declared import DECLARED_CHECKS
from chargeatlas.settings import Assumptions, Settings
from chargeatlas.sources.listing import list_files
from chargeatlas.sources.store import TableStore
from chargeatlas.sources.tables import (
    BOUNDARIES,
    REGISTER_COLUMNS,
    STATIONS,
    VEHICLES,
    table_paths,
)

ROW_KEYS = {DIM_EV: "vehicle_id", DIM_CONNECTOR: "connector_key", BALANCE: "rate_sk"}
STORED_TABLES = tuple(ROW_KEYS)
DEMAND = "int_ev_tla_monthly"
_REGISTER = "stg_vehicle_register"
_PLUG_INS = "int_ev_select"
_BOUNDARIES = "stg_tla_boundaries"
_SNAPSHOTS = tuple(
    model
    for model in WAREHOUSE_MODELS
    if model not in (*STORED_TABLES, _REGISTER, _PLUG_INS, FACT)
)

logger = logging.getLogger(__name__)


class Warehouse:
    """A single run that builds the models from the tables in ``source`` and writes them to ``store``.

    Each table is published with its run number and a fingerprint of its source files and
    settings. A later run needs only this metadata to determine which tables are up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store: TableStore,
        settings: Settings | None = None,
    ) -> None:
        self.spark = spark
        self.source = source
        self.store = store
        self.models = SharedModels.over(spark, source, settings)
        self.run = 1 + max(store.notes(table).get("run", 0) for table in STORED_TABLES)
        self._listings = run_concurrently(
            spark,
            *(
                partial(self._open, source, table)
                for table in (VEHICLES, STATIONS, BOUNDARIES)
            ),
        )

    def next_run(self, assumptions: Assumptions) -> Warehouse:
        """Return the next run with the same sources and new assumptions, reusing assumption-independent results."""
        warehouse = copy(self)
        warehouse.run, warehouse.models = self.run + 1, self.models.assuming(
            assumptions
        )
        return warehouse

    def rebuild(self) -> None:
        """Run a full refresh of every stored table and every snapshot that backs a view."""
        run_concurrently(
            self.spark,
            *(partial(self._write, table) for table in STORED_TABLES + _SNAPSHOTS),
        )

    def finish(self, tables: Sequence[str] = STORED_TABLES) -> None:
        """Build, in order, the tables that are missing or stale (built from different sources or settings)."""
        for table in tables:
            if not self.is_finished(table):
                self._write(table)

    def is_finished(self, table: str) -> bool:
        """Return whether the stored table was built from this run's sources and settings."""
        return self.store.notes(table).get("fingerprint") == self._fingerprint(table)

    def publish_checked(self) -> DataFrame:
        """Write each table as a draft and publish it only if it passes its declared checks (write-audit-publish).

        Rows that fail a check are written to ``<table>_failures``.
        """
        results = run_concurrently(
            self.spark,
            *(partial(self._check_and_publish, table) for table in STORED_TABLES),
        )
        return literal_table(
            self.spark,
            results,
            "model_name string, row_count long, checks_run long, checks_failed long, failures long, published boolean",
        )

    def publish_views(self, schema: str = DEFAULT_SCHEMA) -> dict[str, DataFrame]:
        """Register all models as persistent tables and views, and return them as read from the session catalog."""
        if missing := [
            table for table in STORED_TABLES if not self.store.exists(table)
        ]:
            raise FileNotFoundError(
                f"{missing} have not been published in {self.store.root}"
            )
        if stale := [table for table in STORED_TABLES if not self.is_finished(table)]:
            logger.warning(
                "%s were built from other sources or settings than the views", stale
            )
        run_concurrently(
            self.spark, *(partial(self.finish, [model]) for model in _SNAPSHOTS)
        )
        catalog_schema = Schema(self.store, schema)
        columns = ", ".join(f"string({name}) AS {name}" for name in REGISTER_COLUMNS)
        register_sql = select_files_sql(
            table_paths(self.spark, self.source, VEHICLES), columns
        )
        snapshot_views = {model: catalog_schema.snapshot(model) for model in _SNAPSHOTS}
        return catalog_schema.register(
            STORED_TABLES,
            snapshot_views | {_REGISTER: staged_vehicles_sql(f"({register_sql})")},
            {_PLUG_INS: plug_ins_sql(catalog_schema.name_of(_REGISTER))}
            | catalog_schema.fact(
                catalog_schema.name_of(_BOUNDARIES), self.models.settings
            ),
        )

    def apply_assumptions(self) -> None:
        """Rebuild only the assumption-dependent models: EV dimension, balance and, if published, the demand view."""
        self.finish([DIM_EV, BALANCE])
        if self.store.exists(DEMAND):
            self.finish([DEMAND])
            for catalog_schema in Schema.showing(self.store, DIM_EV):
                catalog_schema.register([], {DEMAND: catalog_schema.snapshot(DEMAND)})

    def run_record(self) -> DataFrame:
        """Return each stored table's row count and the number of the run that built it."""
        return union_all(
            self.store.read(table).select(
                F.lit(table).alias("model_name"),
                F.lit(self.store.notes(table)["run"])
                .cast("long")
                .alias("completed_in_run"),
                F.count("*").alias("row_count"),
            )
            for table in STORED_TABLES
        )

    def _write(self, table: str) -> None:
        publish = (
            partial(publish_table, self.store)
            if table in STORED_TABLES
            else self.store.publish
        )
        publish(
            self.store.draft(table, self.models.named(table)), **self._record(table)
        )

    def _record(self, table: str) -> dict[str, object]:
        return {"run": self.run, "fingerprint": self._fingerprint(table)}

    def _check_and_publish(self, table: str) -> dict[str, object]:
        checks = [check for check in DECLARED_CHECKS if check.model == table]
        draft = self.store.draft(table, self.models.named(table))
        draft_models = {table: self.store.rows(draft)}
        violations = find_violations(draft_models, checks)
        failure_counts = [
            row["failures"] for row in summarise(violations, checks).collect()
        ]
        self.store.write(
            f"{table}_failures", find_offending_rows(draft_models, checks, violations)
        )
        if not any(failure_counts):
            publish_table(self.store, draft, **self._record(table))
        return {
            "model_name": table,
            "row_count": draft_models[table].count(),
            "checks_run": len(checks),
            "checks_failed": sum(map(bool, failure_counts)),
            "failures": sum(failure_counts),
            "published": not any(failure_counts),
        }

    def _fingerprint(self, table: str) -> str:
        vehicles, stations, boundaries = self._listings
        settings = self.models.settings
        inputs = {
            **dict.fromkeys(
                _SNAPSHOTS,
                (stations, boundaries, settings.calendar, settings.supply_rules),
            ),
            **dict.fromkeys(
                (BALANCE, DEMAND), (vehicles, stations, boundaries, settings)
            ),
            DIM_EV: (vehicles, settings.assumptions),
            DIM_CONNECTOR: (stations, boundaries),
        }
        return hashlib.sha256(repr(inputs[table]).encode()).hexdigest()

    def _open(self, source: str, table: str) -> int:
        """Validate a source table's columns before any write, and hash its file names, sizes and timestamps."""
        self.models.sources.table(table)
        return list_files(self.spark, source, table).agg(F.bit_xor("stamp")).first()[0]
