"""Estimate the share of each region's area within a given radius of a fast station.

Each region is sampled with roughly the same number of equal-area points, however small, narrow or fragmented it is.
Points lie on evenly spaced meridians (scanlines), in the interior intervals between the region's edge crossings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.functions.sphere import AXES, Vector
from chargeatlas.geo.rings import boundary_edges
from chargeatlas.geo.sites import SITE_KEYS, get_distinct_sites
from chargeatlas.operators.frames import union_all
from chargeatlas.operators.lineage import run_concurrently, materialise_all
from chargeatlas.operators.proximity import filter_within_distance

_CROSSINGS_PER_REGION = 1024
_POINTS_PER_REGION = 8192
# Offset each meridian's points by this fraction of their spacing so that adjacent meridians do not align.
_GOLDEN_RATIO_OFFSET = (math.sqrt(5) - 1) / 2
# Tolerance for floating-point error between coincident edges (about six micrometres).
_LENGTH_EPSILON = 1e-12


def estimate_area_coverage(
    boundaries: DataFrame, stations: DataFrame, radii_km: Sequence[int]
) -> DataFrame:
    """Estimate the share of area within each radius of a fast station, for every region with a non-zero area."""
    fast_sites = get_distinct_sites(
        stations.filter("is_fast").dropna(subset=SITE_KEYS)
    ).select(*AXES)
    points, fast_sites = materialise_all(
        sample_equal_area_points(boundaries), fast_sites
    )

    def find_covered(radius: int) -> DataFrame:
        return filter_within_distance(points, fast_sites, radius).select(
            "tla_name_key", F.lit(radius).alias("within")
        )

    radii = sorted(set(radii_km))
    total_points = F.count_if(F.isnull("within"))
    shares = (
        F.struct(
            F.lit(km).cast("long"), F.count_if(F.col("within") == km) / total_points
        )
        for km in radii
    )
    return (
        union_all(
            [
                points,
                *run_concurrently(
                    points.sparkSession, *(partial(find_covered, km) for km in radii)
                ),
            ]
        )
        .groupBy("tla_name_key")
        .agg(F.array(*shares).alias("shares"))
        .select("tla_name_key", F.inline("shares").alias("radius_km", "covered_share"))
    )


def sample_equal_area_points(boundaries: DataFrame) -> DataFrame:
    """Sample points evenly over each region. Area is uniform in longitude and ``height``, the sine of latitude."""
    height, length = F.col("height"), F.col("length")
    window = Window.partitionBy("tla_name_key", "meridian").orderBy("height")
    spacing = (
        F.sum(length).over(Window.partitionBy("tla_name_key")) / _POINTS_PER_REGION
    )
    start = (F.sum(length).over(window) - length) / F.col("spacing") + F.pmod(
        F.col("meridian") * _GOLDEN_RATIO_OFFSET, F.lit(1)
    )
    first = F.ceil("start")
    last = F.ceil(F.col("start") + length / F.col("spacing")) - 1
    latitude = F.degrees(
        F.asin(
            F.least(
                height + (F.col("step") - F.col("start")) * F.col("spacing"), F.lit(1)
            )
        )
    )
    return (
        _find_interior_intervals(_find_meridian_crossings(boundaries))
        .withColumn("spacing", spacing)
        .withColumn("start", start)
        .withColumn("step", F.explode(F.when(first <= last, F.sequence(first, last))))
        .select("tla_name_key", *Vector.from_degrees("longitude", latitude).aliased())
    )


def _find_meridian_crossings(boundaries: DataFrame) -> DataFrame:
    """Intersect each edge with its region's meridians.

    Edges include only their western endpoint, so a shared vertex is not double-counted.
    """
    shapes = boundaries.select("tla_name_key", "boundary_wkt").dropna().distinct()
    lon1 = F.col("lon1")
    lon2 = F.col("lon2")
    meridian_count = F.col("meridians")
    low, high, wraps = (
        F.least(lon1, lon2),
        F.greatest(lon1, lon2),
        F.abs(lon2 - lon1) > 180,
    )
    total_lon_span = F.sum(180 - F.abs(180 - (high - low))).over(
        Window.partitionBy("tla_name_key")
    )
    low, high = (
        F.ceil((lon + 180) / 360 * meridian_count - 0.5) for lon in (low, high)
    )
    first = F.when(wraps, high).otherwise(low)
    last = F.when(wraps, low + meridian_count).otherwise(high) - 1
    sin_dlon1, sin_dlon2 = (
        F.sin(F.radians(F.col("longitude") - lon)) for lon in (lon1, lon2)
    )
    tan_lat = F.try_divide(
        F.tan(F.radians("lat2")) * sin_dlon1 - F.tan(F.radians("lat1")) * sin_dlon2,
        F.sin(F.radians(lon2 - lon1)),
    )
    return (
        boundary_edges(
            shapes.withColumn("shape", F.xxhash64("boundary_wkt")),
            ["tla_name_key", "shape"],
        )
        .withColumn(
            "meridians",
            F.ceil(F.try_divide(F.lit(360 * _CROSSINGS_PER_REGION), total_lon_span)),
        )
        .withColumn(
            "meridian", F.explode(F.when(first <= last, F.sequence(first, last)))
        )
        .withColumn("meridian", F.pmod("meridian", meridian_count))
        .withColumn("longitude", (F.col("meridian") + 0.5) * 360 / meridian_count - 180)
        .withColumns(
            {
                "polygon": F.struct("shape", "polygon_number"),
                "height": F.sin(F.atan(tan_lat)),
            }
        )
    )


def _find_interior_intervals(crossings: DataFrame) -> DataFrame:
    """Scan each meridian northwards for intervals inside a polygon's exterior ring and outside all of its holes."""
    meridian_keys = ["tla_name_key", "meridian", "longitude"]
    heights = F.col("heights")
    # A ring that encloses a pole has an odd number of crossings, so close its interval at the nearer pole.
    pole_height = F.when(
        F.array_min(heights) + F.array_max(heights) > 0, 1.0
    ).otherwise(-1.0)
    closed_heights = F.when(
        F.size(heights) % 2 == 1, F.array_append(heights, pole_height)
    ).otherwise(heights)
    delta = F.when(F.col("place") % 2 == 0, 1).otherwise(-1) * F.when(
        F.col("ring_number") == 1, 1
    ).otherwise(2)
    sort_keys = ["height", "polygon", "ring_number", "place"]
    state = F.sum("change").over(
        Window.partitionBy(*meridian_keys, "polygon").orderBy(sort_keys)
    )
    meridian_window = Window.partitionBy(meridian_keys).orderBy(sort_keys)
    return (
        crossings.groupBy(*meridian_keys, "polygon", "ring_number")
        .agg(F.collect_list("height").alias("heights"))
        .select(
            "*", F.posexplode(F.sort_array(closed_heights)).alias("place", "height")
        )
        .withColumn("change", delta)
        .withColumn(
            "entered",
            (state == 1).cast("int") - (state - F.col("change") == 1).cast("int"),
        )
        .withColumn("covering", F.sum("entered").over(meridian_window))
        .withColumn("length", F.lead("height").over(meridian_window) - F.col("height"))
        .filter((F.col("covering") > 0) & (F.col("length") > _LENGTH_EPSILON))
        .select(*meridian_keys, "height", "length")
    )
