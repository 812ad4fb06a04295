"""Helpers for sites, the distinct station coordinates. Multiple stations may share a site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.functions.sphere import Vector

SITE_KEYS = ["point_lon", "point_lat"]


def with_unit_vector(df: DataFrame) -> DataFrame:
    """Add the site's unit vector as columns ``x``, ``y`` and ``z``."""
    return df.select("*", *Vector.canonical(*SITE_KEYS).aliased())


def get_distinct_sites(stations: DataFrame) -> DataFrame:
    """Return the distinct sites with their unit vectors."""
    return with_unit_vector(stations.select(SITE_KEYS).distinct())


def limit_stations_per_site(stations: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` stations with the smallest ids at each site, with their rank in ``place``.

    Spark applies this limit before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(SITE_KEYS).orderBy("station_id"))
    return with_unit_vector(
        stations.withColumn("place", rank).filter(F.col("place") <= limit)
    )
