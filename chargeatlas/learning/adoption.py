"""Fit a logistic curve to each region's plug-in share of registrations."""

from __future__ import annotations

import sys
import warnings

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.months import MonthRange, month_index
from chargeatlas.models.vehicles import ev_type
from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.operators.lineage import materialise

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-12
_MIN_SIGNIFICANT_STEP = 1e-6


def fit_adoption_curves(
    vehicles: DataFrame, regions: DataFrame, calendar: MonthRange, months_ahead: int
) -> DataFrame:
    """Fit a logistic curve per official region and evaluate it at the last calendar month and ``months_ahead`` later.

    Monthly counts are sufficient statistics for the likelihood, so each region is fitted on one row per month.
    """
    month = F.col("first_registration_month_date")
    monthly_counts = materialise(
        vehicles.where(F.isnotnull("motive_power"))
        .groupBy(F.col("district_name").alias("tla_name"), month)
        .agg(F.count("*").alias("vehicles"), F.count(ev_type()).alias("evs"))
    )
    curves = (
        monthly_counts.where(calendar.contains(month))
        .join(broadcast_if_small(regions), "tla_name", "left_semi")
        .select(
            "tla_name",
            (month_index(month) - month_index(calendar.last_month)).alias("month"),
            "vehicles",
            "evs",
        )
        .groupBy("tla_name")
        .applyInPandas(
            _fit_region,
            "tla_name string, vehicle_count long, ev_count long, intercept double, slope double",
        )
    )

    def predict_share(month_offset: int) -> Column:
        return 1 / (1 + F.exp(-F.col("intercept") - F.col("slope") * month_offset))

    return (
        regions.join(curves, "tla_name", "left")
        .fillna(0, ["vehicle_count", "ev_count"])
        .select(
            "tla_name",
            "vehicle_count",
            "ev_count",
            F.col("slope").alias("monthly_slope"),
            predict_share(0).alias("fitted_share"),
            predict_share(months_ahead).alias("projected_share"),
        )
    )


def _fit_region(counts: pd.DataFrame) -> pd.DataFrame:
    coefficients = fit_logistic(
        *(counts[name].to_numpy(float) for name in ("month", "vehicles", "evs"))
    )
    return pd.DataFrame(
        [
            (
                counts["tla_name"].iloc[0],
                counts["vehicles"].sum(),
                counts["evs"].sum(),
                *coefficients,
            )
        ]
    )


def fit_logistic(
    times: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> tuple[float | None, float | None]:
    """Estimate the maximum-likelihood intercept and slope using Newton's method.

    Returns ``(None, None)`` if the outcomes are separable by time, because no maximum exists.
    """
    pos_times = times[successes > 0]
    neg_times = times[successes < trials]
    if (
        not pos_times.size
        or not neg_times.size
        or pos_times.max() <= neg_times.min()
        or neg_times.max() <= pos_times.min()
    ):
        return None, None
    mean_time = np.average(times, weights=trials)
    design = np.column_stack([np.ones_like(times), times - mean_time])

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return successes @ np.logaddexp(0, -logits) + (
            trials - successes
        ) @ np.logaddexp(0, logits)

    beta = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -design @ beta))
        hessian = design.T @ (
            design * (trials * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.lstsq(
            hessian, design.T @ (successes - trials * probabilities), rcond=None
        )[0]
        while loss(beta + step) > loss(beta) * (1 + _TOLERANCE):
            step /= 2
        beta += step
        if np.abs(step).max() < _TOLERANCE:
            break
    if np.abs(step).max() > _MIN_SIGNIFICANT_STEP:
        warnings.warn(
            f"a curve was still moving after {_MAX_NEWTON_STEPS} steps; its last estimate is reported"
        )
    return beta[0] - beta[1] * mean_time, beta[1]
