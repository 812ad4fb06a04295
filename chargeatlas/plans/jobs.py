"""Jobs that build the warehouse from the Parquet tables in the ``source`` directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chargeatlas.changes.jobs import station_document_merge, vehicle_register_merge
from chargeatlas.functions.energy import kwh_or_zero
from chargeatlas.models.balance import DEMAND_KWH, RATIO
from chargeatlas.operators.frames import literal_table, union_all
from chargeatlas.operators.lineage import run_concurrently
from chargeatlas.operators.monthly import month_span
from chargeatlas.plans.catalog import DEFAULT_SCHEMA, Schema
from chargeatlas.plans.graph import (
    BALANCE,
    DIM_CONNECTOR,
    DIM_EV,
    FACT,
    WAREHOUSE_MODELS,
    ReleaseModels,
    SharedModels,
)
from chargeatlas.plans.warehouse import DEMAND, ROW_KEYS, STORED_TABLES, Warehouse
from chargeatlas.quality.profiling import diff_by_key
from chargeatlas.settings import Assumptions, Settings
from chargeatlas.sources.store import TableStore
from chargeatlas.sources.tables import BOUNDARIES, STATIONS, VEHICLES, Sources

# Larger batteries and longer trips, with most charging done at home.
HOME_CHARGING_SCENARIO = {
    "bev_battery_capacity_kwh": "75",
    "phev_capacity_factor": "0.3",
    "monthly_distance_km": "1000",
    "range_per_charge_km": "450",
    "charging_efficiency": "0.88",
    "public_charging_share": "0.4",
}
# Measure column per assumption-dependent model; its total shows which assumptions the model was built with.
_MEASURES = {
    DIM_EV: "assumed_battery_capacity_kwh",
    DEMAND: DEMAND_KWH,
    BALANCE: DEMAND_KWH,
    FACT: RATIO,
}


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Rebuild all seventeen models (three stored tables and fourteen views) and return their row counts."""
    warehouse = Warehouse(spark, source, TableStore.at(spark, target), settings)
    warehouse.rebuild()
    return union_all(
        df.select(
            F.lit(model).alias("model_name"),
            F.lit("table" if model in STORED_TABLES else "view").alias("stored_as"),
            F.count("*").alias("row_count"),
        )
        for model, df in warehouse.publish_views(schema).items()
    )


def resume_warehouse(
    spark: SparkSession, source: str, target: str, settings: Settings | None = None
) -> DataFrame:
    """Resume an interrupted build, skipping tables that are already up to date."""
    warehouse = Warehouse(spark, source, TableStore(spark, target), settings)
    warehouse.finish()
    return warehouse.run_record()


def build_in_two_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    stop_after: str = DIM_EV,
) -> DataFrame:
    """Build the tables through ``stop_after``, then resume in a second run using only the stored run metadata."""
    store = TableStore.at(spark, target)
    Warehouse(spark, source, store).finish(
        STORED_TABLES[: STORED_TABLES.index(stop_after) + 1]
    )
    return resume_warehouse(spark, source, store.root)


def publish_checked_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Build the stored tables, run their declared checks, and publish only those that pass."""
    return Warehouse(
        spark, source, TableStore.at(spark, target), settings
    ).publish_checked()


def rebuild_under_scenario(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    overrides: Mapping[str, object] = HOME_CHARGING_SCENARIO,
) -> DataFrame:
    """Rebuild the assumption-dependent tables with ``overrides`` and return a summary per region.

    Missing tables are first built with the defaults. The connector dimension uses no assumptions and is not rebuilt.
    """
    scenario = Assumptions.from_overrides(overrides)
    store = TableStore.at(spark, target)
    warehouse = Warehouse(spark, source, store)
    warehouse.finish([table for table in STORED_TABLES if not store.exists(table)])
    warehouse.next_run(scenario).apply_assumptions()
    return _latest_by_region(store.read(BALANCE), store.read(DIM_EV))


def publish_in_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schema: str = "chargeatlas",
    settings: Settings | None = None,
    overrides: Mapping[str, object] = HOME_CHARGING_SCENARIO,
) -> DataFrame:
    """Publish all models to the catalog, rebuild with ``overrides``, and summarise each run from a new session."""
    catalog_schema = Schema(TableStore.at(spark, target), schema)
    warehouse = Warehouse(spark, source, catalog_schema.store, settings)
    warehouse.rebuild()
    warehouse.publish_views(schema)
    baseline = _collect_catalog_summaries(spark.newSession(), catalog_schema)
    warehouse.next_run(Assumptions.from_overrides(overrides)).apply_assumptions()
    ddl = "schema_name string, in_stage boolean, stored_as string, row_count long, measure_total decimal(38,6)"
    return _build_run_report(
        spark,
        [baseline, _collect_catalog_summaries(spark.newSession(), catalog_schema)],
        ddl,
    )


def publish_open_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    overrides: Mapping[str, object] | None = HOME_CHARGING_SCENARIO,
) -> DataFrame:
    """Export the stored tables as plain Parquet and read them back as a consumer would; repeat with any overrides."""
    store = TableStore.at(spark, target)
    models = SharedModels.over(spark, source, settings)

    def export_table(run_models: SharedModels, table: str) -> Row:
        df = spark.read.parquet(store.export(table, run_models.named(table)))
        return df.agg(
            F.lit(",".join(sorted(df.columns))).alias("column_names"),
            F.count_distinct(ROW_KEYS[table]).alias("distinct_keys"),
            *_summary_aggregates(
                table, "power_kw" if table == DIM_CONNECTOR else _MEASURES[table]
            ),
        ).first()

    def export_all(run_models: SharedModels) -> list[Row]:
        return run_concurrently(
            spark,
            *(partial(export_table, run_models, table) for table in STORED_TABLES),
        )

    runs = [export_all(models)]
    if overrides:
        runs.append(export_all(models.assuming(Assumptions.from_overrides(overrides))))
    return _build_run_report(
        spark,
        runs,
        "column_names string, row_count long, distinct_keys long, measure_total decimal(38,2)",
    )


def preview_release(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Diff a build from the snapshots against a build from the merged change feeds and revised boundaries."""
    root = TableStore.at(spark, target).root
    sources = Sources.in_folder(spark, source)
    loaders = {
        VEHICLES: partial(vehicle_register_merge, spark, source, cuts=()),
        STATIONS: partial(station_document_merge, spark, source, cuts=()),
        BOUNDARIES: lambda: sources.revised_boundaries,
    }
    merged = Sources(
        spark,
        dict(zip(loaders, run_concurrently(spark, *loaders.values()))).__getitem__,
    )
    builds = {
        f"{root}/before": ReleaseModels(sources, settings),
        f"{root}/after": ReleaseModels(merged, settings),
    }

    def write_table(path: str, table: str) -> None:
        TableStore(spark, path).write(table, builds[path].named(table))

    run_concurrently(
        spark,
        *(
            partial(write_table, path, table)
            for path in builds
            for table in STORED_TABLES
        ),
    )
    return compare_builds(spark, *builds, target=root)


def compare_builds(
    spark: SparkSession, source: str, later: str, target: str | None = None
) -> DataFrame:
    """Diff the builds in the ``source`` and ``later`` directories and write the keys of the rows that differ."""
    before = TableStore(spark, source)
    after = TableStore(spark, later)
    diffs = (
        diff_by_key(before.read(table), after.read(table), key).select(
            F.lit(table).alias("model_name"), "*"
        )
        for table, key in ROW_KEYS.items()
    )
    return TableStore.at(spark, target).write("build_differences", union_all(diffs))


def _summary_aggregates(model: str, measure: str | None) -> list[Column]:
    total = (
        F.zeroifnull(F.sum(F.col(measure).cast("decimal(38,6)")))
        if measure
        else F.lit(None)
    )
    return [
        F.lit(model).alias("model_name"),
        F.count("*").alias("row_count"),
        total.alias("measure_total"),
    ]


def _collect_catalog_summaries(
    session: SparkSession, catalog_schema: Schema
) -> list[Row]:
    """Return one summary row per model, collected eagerly because the next run changes the catalog's data."""

    def summarise_model(model: str) -> DataFrame:
        entry = session.catalog.getTable(catalog_schema.name_of(model))
        return session.table(catalog_schema.name_of(model)).agg(
            F.lit(entry.database).alias("schema_name"),
            F.lit(entry.database == catalog_schema.stage).alias("in_stage"),
            F.lit("view" if entry.tableType == "VIEW" else "table").alias("stored_as"),
            *_summary_aggregates(model, _MEASURES.get(model)),
        )

    return union_all(map(summarise_model, WAREHOUSE_MODELS)).collect()


def _build_run_report(
    spark: SparkSession, runs: list[list[Row]], ddl: str
) -> DataFrame:
    records = (
        {"run_number": run_number, **row.asDict()}
        for run_number, rows in enumerate(runs, 1)
        for row in rows
    )
    return literal_table(spark, records, f"run_number long, model_name string, {ddl}")


def _latest_by_region(balance: DataFrame, evs: DataFrame) -> DataFrame:
    fleet_totals = evs.groupBy("tla_name").agg(
        F.count("*").alias("ev_rows"),
        F.sum("assumed_battery_capacity_kwh").alias("battery_capacity_kwh"),
    )
    return (
        balance.filter(F.col("month_date") == month_span(balance).last_month)
        .join(fleet_totals, "tla_name", "left")
        .select(
            "tla_name",
            F.zeroifnull("ev_rows").alias("ev_rows"),
            kwh_or_zero(F.col("battery_capacity_kwh")).alias("battery_capacity_kwh"),
            "month_date",
            DEMAND_KWH,
            RATIO,
        )
    )
