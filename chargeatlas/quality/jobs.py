"""Data quality jobs that read the Parquet tables in the ``source`` directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.plans.graph import (
    BALANCE,
    DIM_CONNECTOR,
    DIM_EV,
    ValidationModels,
    Models,
    SharedModels,
)
from chargeatlas.quality import audits, profiling, repairs
from chargeatlas.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    count_offending_rows,
    find_violations,
    find_offending_rows,
    summarise,
)
from chargeatlas.quality.declared import DECLARED_CHECKS, checks_of_kind
from chargeatlas.quality.quarantine import split_register, split_stations
from chargeatlas.settings import Settings
from chargeatlas.sources.store import TableStore
from chargeatlas.sources.tables import STATION_CHANGES, STATIONS, VEHICLES, Sources


def _build_models_for_checks(
    spark: SparkSession,
    source: str,
    checks: Sequence[Check],
    settings: Settings | None = None,
) -> dict[str, DataFrame]:
    return ValidationModels.over(spark, source, settings).build(
        model for check in checks for model in check.models
    )


def _find_offending_values(
    spark: SparkSession, source: str, kind: str, value_column: str
) -> DataFrame:
    checks = checks_of_kind(kind)
    violations = find_violations(
        _build_models_for_checks(spark, source, checks), checks
    )
    return violations.select(
        "model_name", "column_name", F.col("value").alias(value_column), "row_count"
    )


def check_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run all declared checks and write the failure count for each."""
    violations = find_violations(
        _build_models_for_checks(spark, source, DECLARED_CHECKS, settings),
        DECLARED_CHECKS,
    )
    return TableStore.at(spark, target).write(
        "check_report", summarise(violations, DECLARED_CHECKS)
    )


def missing_values(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count nulls in each required column and write the rows that contain them."""
    checks = checks_of_kind(NOT_NULL)
    models = SharedModels.over(spark, source).build(check.model for check in checks)
    invalid_df = TableStore.at(spark, target).write(
        "rows_with_missing_values", find_offending_rows(models, checks)
    )
    return count_offending_rows(models, checks, invalid_df).drop("check_name")


def repeated_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate values in columns declared as keys."""
    return _find_offending_values(spark, source, UNIQUE, "repeated_value")


def unaccepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Find values that fail their column's accepted-values check."""
    return _find_offending_values(spark, source, ACCEPTED_VALUES, "offending_value")


def orphan_values(spark: SparkSession, source: str) -> DataFrame:
    """Find region codes and names with no match in the boundaries table."""
    return _find_offending_values(spark, source, RELATIONSHIPS, "orphan_value")


def vehicle_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write valid vehicle register rows and quarantine the rest with their rejection reasons."""
    models = Models.over(spark, source)
    return split_register(models.sources.vehicles, models.regions).store(
        TableStore.at(spark, target), "vehicles"
    )


def station_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write station documents that pass the staging checks and quarantine the rest with their rejection reasons."""
    return split_stations(Sources.in_folder(spark, source).stations).store(
        TableStore.at(spark, target), "stations"
    )


def station_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report the JSON keys and value types observed in the station snapshot and its change feed."""
    sources = Sources.in_folder(spark, source)
    return audits.detect_schema_drift(
        {STATIONS: sources.stations, STATION_CHANGES: sources.station_changes}
    )


def connector_count_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find stations whose declared connector count does not match their connector list."""
    return audits.reconcile_connector_counts(Models.over(spark, source).stations)


def balance_leakage_audit(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report the supply and demand excluded from the balance because of unmatched region names."""
    models = Models.over(spark, source, settings)
    months = models.balance.months
    return audits.find_balance_leakage(
        models.demand, models.supply, models.boundaries, months
    )


def corrected_coordinates(spark: SparkSession, source: str) -> DataFrame:
    """Apply the manually maintained coordinate corrections to the stations."""
    models = Models.over(spark, source)
    return repairs.apply_corrections(models.stations, models.sources.corrections)


def connector_list_repair(spark: SparkSession, source: str) -> DataFrame:
    """Recover the connector groups and exact power ratings lost by positional parsing."""
    return repairs.recover_connector_groups(Models.over(spark, source).stations)


def region_name_matching(
    spark: SparkSession, source: str, max_edits: int = 3
) -> DataFrame:
    """Suggest the official region for each misspelt district name in the register."""
    models = Models.over(spark, source)
    return repairs.suggest_regions(models.vehicles, models.regions, max_edits)


def station_coordinate_repair(spark: SparkSession, source: str) -> DataFrame:
    """Propose fixes for mistyped coordinates that leave stations outside every region."""
    models = Models.over(spark, source)
    return repairs.propose_coordinates(models.located_stations, models.region_index)


def source_month_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report the months where registrations and station openings overlap, and each source's row count outside them."""
    models = Models.over(spark, source)
    return audits.compute_month_coverage(
        {
            VEHICLES: models.vehicles.withColumnRenamed(
                "first_registration_month_date", "month_date"
            ),
            STATIONS: models.stations.withColumnRenamed(
                "first_operational_month", "month_date"
            ),
        }
    )


def conversion_losses(spark: SparkSession, source: str) -> DataFrame:
    """Count the source values that permissive casts in staging silently convert to null."""
    sources = Sources.in_folder(spark, source)
    return audits.count_conversion_losses(
        sources.vehicles, sources.stations, sources.boundaries
    )


def column_profile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Write the null count, distinct count, min, max and mode of each column in the staging and warehouse tables."""
    names = (
        "stg_vehicle_register",
        "stg_charging_stations",
        "stg_tla_boundaries",
        DIM_EV,
        DIM_CONNECTOR,
        BALANCE,
    )
    profile = profiling.profile_columns(
        SharedModels.over(spark, source, settings).build(names)
    )
    return TableStore.at(spark, target).write("column_profile", profile)
