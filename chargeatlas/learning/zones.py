"""Compact planning zones using k-means on the unit sphere, which avoids a discontinuity at the antimeridian."""

from __future__ import annotations

from itertools import starmap

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chargeatlas.functions.sphere import AXES, Vector
from chargeatlas.geo.sites import SITE_KEYS, with_unit_vector
from chargeatlas.operators.frames import literal_table
from chargeatlas.operators.lineage import materialise_with_count

# Convergence threshold: stop when updating all centres would reduce the cost by less than this fraction.
_MIN_GAIN = 0.002
# Squared distance tolerance (a few micrometres) within which a station coincides with its centre.
_SQUARED_DISTANCE_EPSILON = 1e-24


def assign_service_zones(
    stations: DataFrame, num_zones: int, seed: int = 1
) -> DataFrame:
    """Assign each station to the nearest of ``num_zones`` centres, capped at one centre per distinct point.

    MLlib fits the centres in 3D space. They are then projected onto the sphere and refined until no zone is empty
    and the cost converges. Only one summary row per zone is collected to the driver.
    """
    points, station_count = materialise_with_count(
        with_unit_vector(stations.select("station_id", *SITE_KEYS)).drop(*SITE_KEYS)
    )
    if not station_count:
        return literal_table(
            stations.sparkSession,
            [],
            "station_id long, zone_id long, centre_lon double, centre_lat double",
        )
    features = points.select(array_to_vector(F.array(*AXES)).alias("features"))
    initial_centres = (
        KMeans(k=max(num_zones, 2), seed=seed, maxIter=10)
        .fit(features)
        .clusterCenters()
    )
    centres = [_normalise_vector(centre) for centre in initial_centres[:num_zones]]
    while True:
        assignments = points.select(
            "*", _find_nearest_centre(centres).alias("nearest")
        ).select(*points.columns, "nearest.*")
        zones = _summarise_zones(assignments)
        updated_centres = _update_centres(centres, zones, num_zones)
        if updated_centres is None:
            break
        centres = updated_centres
    records = (
        {
            "zone": zone.zone,
            "zone_id": zone.zone_id,
            **dict(zip(AXES, centres[zone.zone])),
        }
        for zone in zones
    )
    zone_lookup = literal_table(
        stations.sparkSession,
        records,
        "zone int, zone_id long, x double, y double, z double",
    )
    centre = Vector.named()
    return (
        assignments.select("station_id", "zone")
        .join(F.broadcast(zone_lookup), "zone")
        .select(
            "station_id",
            "zone_id",
            centre.longitude().alias("centre_lon"),
            centre.latitude().alias("centre_lat"),
        )
    )


def _normalise_vector(vector: np.ndarray) -> np.ndarray:
    """Scale to unit length. A zero vector maps to the north pole, since any centre is equally good for that zone."""
    norm = np.linalg.norm(vector)
    return vector / norm if norm else np.array([0.0, 0.0, 1.0])


def _find_nearest_centre(centres: list[np.ndarray]) -> Column:
    """Return a struct of the squared distance to the nearest centre (``cost``) and that centre's index (``zone``)."""

    def distance_struct(zone: int, centre: np.ndarray) -> Column:
        deltas = (f"({axis} - {value:.17e})" for axis, value in zip(AXES, centre))
        return F.expr(
            f"({' + '.join(f'{delta} * {delta}' for delta in deltas)} AS cost, {zone} AS zone)"
        )

    return F.array_min(F.array(*starmap(distance_struct, enumerate(centres))))


def _summarise_zones(assignments: DataFrame) -> list[Row]:
    summaries = assignments.groupBy("zone").agg(
        F.min("station_id").alias("zone_id"),
        F.sum("cost").alias("cost"),
        F.array(*map(F.sum, AXES)).alias("total"),
        F.max(F.struct("cost", F.array(*AXES).alias("position"))).alias("farthest"),
    )
    return sorted(summaries.collect(), key=lambda zone: zone.farthest, reverse=True)


def _update_centres(
    centres: list[np.ndarray], zones: list[Row], num_zones: int
) -> list[np.ndarray] | None:
    """Recompute the centroids and reseed empty zones at the farthest stations. Return None once converged."""
    centroids = [_normalise_vector(np.array(zone.total)) for zone in zones]
    farthest_points = [
        np.array(zone.farthest.position)
        for zone in zones
        if zone.farthest.cost > _SQUARED_DISTANCE_EPSILON
    ]
    if farthest_points and len(zones) < num_zones:
        return (centroids + farthest_points)[:num_zones]
    gains = (
        np.linalg.norm(zone.total) * np.sum((centroid - centres[zone.zone]) ** 2)
        for zone, centroid in zip(zones, centroids)
    )
    return (
        centroids
        if farthest_points and sum(gains) > _MIN_GAIN * sum(zone.cost for zone in zones)
        else None
    )
