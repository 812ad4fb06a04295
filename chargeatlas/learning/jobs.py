"""Jobs that fit models to the Parquet tables in the ``source`` directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.learning.adoption import fit_adoption_curves
from chargeatlas.learning.anomalies import score_stations
from chargeatlas.learning.connector_power import impute_power
from chargeatlas.learning.motive_power import impute_motive_power
from chargeatlas.learning.zones import assign_service_zones
from chargeatlas.operators.frames import repartition_if_small
from chargeatlas.plans.graph import Models
from chargeatlas.settings import Settings
from chargeatlas.sources.store import TableStore


def ev_adoption_curve(
    spark: SparkSession,
    source: str,
    months_ahead: int = 24,
    settings: Settings | None = None,
) -> DataFrame:
    """Fit a logistic curve to each region's plug-in share of registrations and forecast ``months_ahead`` months."""
    models = Models.over(spark, source, settings)
    return fit_adoption_curves(
        models.vehicles, models.regions, models.settings.calendar, months_ahead
    )


def motive_power_imputation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict which vehicles are plug-ins and write the holdout metrics to ``motive_power_validation``."""
    imputation = impute_motive_power(
        repartition_if_small(Models.over(spark, source).vehicles)
    )
    return imputation.report(TableStore.at(spark, target), "motive_power_validation")


def connector_power_imputation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Impute connector power ratings and write the holdout metrics to ``connector_power_validation``."""
    imputation = impute_power(Models.over(spark, source).unique_stations)
    return imputation.report(TableStore.at(spark, target), "connector_power_validation")


def station_service_zones(
    spark: SparkSession, source: str, zones: int = 20
) -> DataFrame:
    """Cluster the stations into compact planning zones that ignore administrative borders."""
    return assign_service_zones(Models.over(spark, source).stations_in_regions, zones)


def station_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score stations whose power, position or changes are unusual for their operator and region."""
    models = Models.over(spark, source)
    return score_stations(
        models.located_unique_stations, models.sources.station_changes
    )
