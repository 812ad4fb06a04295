"""Impute power ratings for connector groups whose power could not be parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.learning.peers import with_peer_statistic
from chargeatlas.learning.validation import ImputationResult, is_held_out
from chargeatlas.models.connectors import unpack_connectors
from chargeatlas.operators.lineage import run_concurrently, materialise

# Ordered from most to least predictive: operators tend to buy the same few charger models for years.
_PEER_LEVELS = (
    ("current", "plug", "operator", "opening_year"),
    ("current", "plug", "operator"),
    ("current", "operator"),
    ("current", "plug"),
    ("current",),
)
_MIN_PEERS = 5


def impute_power(stations: DataFrame) -> ImputationResult:
    """Predict each group's kW as the median of its most similar labelled peers, which minimises absolute error."""
    groups = materialise(
        unpack_connectors(stations, keep=["station_operator"]).selectExpr(
            "station_id",
            "connector_group_number",
            "power_kw",
            "upper(current_type) AS current",
            "upper(connector_type) AS plug",
            "upper(station_operator) AS operator",
            "year(first_operational_month) AS opening_year",
        )
    )
    labelled = groups.filter(F.isnotnull("power_kw"))
    # Split by station to avoid leakage, because connector groups at the same station tend to be similar.
    in_holdout = is_held_out("station_id")
    predictions, validation = run_concurrently(
        stations.sparkSession,
        lambda: _predict(groups, labelled, _PEER_LEVELS, "predicted_kw"),
        lambda: _validate(labelled.filter(in_holdout), labelled.filter(~in_holdout)),
    )
    filled_kw = F.coalesce("power_kw", "predicted_kw").alias("filled_kw")
    return ImputationResult(
        predictions.select(
            "station_id",
            "connector_group_number",
            "power_kw",
            "predicted_kw",
            filled_kw,
        ),
        validation,
    )


def _predict(
    groups: DataFrame,
    training: DataFrame,
    levels: tuple[tuple[str, ...], ...],
    output_col: str,
) -> DataFrame:
    median = F.percentile_approx(F.col("power_kw").cast("double"), 0.5)
    return with_peer_statistic(groups, training, levels, median, _MIN_PEERS, output_col)


def _validate(holdout: DataFrame, training: DataFrame) -> DataFrame:
    predictions = _predict(
        _predict(holdout, training, _PEER_LEVELS, "predicted_kw"),
        training,
        (),
        "median_kw",
    )
    return predictions.selectExpr(
        "count(*) AS held_out_groups",
        "avg(abs(power_kw - predicted_kw)) AS mean_absolute_error_kw",
        "avg(abs(power_kw - median_kw)) AS baseline_error_kw",
    )
