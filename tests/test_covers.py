"""Tests for the point-in-polygon join."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeatlas.operators.covers import AreaIndex
from chargeatlas.session import default_settings
from tests.brute_force import unit_vectors
from tests.builders import wkt_box, make_dataframe, wkt_ring

AREAS = [
    ("west", f"POLYGON({wkt_box(10, 0, 11, 1)}, {wkt_box(10.4, 0.4, 10.6, 0.6)})"),
    ("east", f"POLYGON({wkt_ring((11, 0), (11, 1), (12, 1), (12, 0))})"),
    (
        "atoll",
        f"MULTIPOLYGON(({wkt_box(20, 0, 23, 3)}, {wkt_box(21, 1, 22, 2)}),"
        f" ({wkt_box(21.4, 1.4, 21.6, 1.6)}), ({wkt_box(22.5, 0, 24, 1)}))",
    ),
    ("seam", f"POLYGON({wkt_box(179, -41, -179, -40)})"),
    (
        "cut at the seam",
        f"POLYGON({wkt_ring((179, 5), (-180, 5), (180, 5), (180, 6), (179, 6))})",
    ),
    ("wide", f"POLYGON({wkt_box(-100, 50, -40, 60)})"),
    ("north cap", f"POLYGON({wkt_ring((0, 88), (120, 88), (-120, 88))})"),
    ("south cap", f"POLYGON({wkt_ring((0, -88), (120, -88), (-120, -88))})"),
    ("twice", f"POLYGON({wkt_box(30, 0, 31, 1)})"),
    ("twice", f"POLYGON({wkt_box(30, 0, 31, 1)})"),
    ("unclosed", "POLYGON((40 0, 41 0, 41 1, 40 1))"),
]
DEGREES_PER_MILLIMETRE = 9e-9
COVERS_CASES = {
    "inside": ((10.2, 0.2), ["west"]),
    "in a hole": ((10.5, 0.5), []),
    "on the ring of a hole": ((10.4, 0.5), ["west"]),
    "below a vertex of a hole": ((10.4, 0.2), ["west"]),
    "on a shared border": ((11, 0.5), ["east", "west"]),
    "on a shared vertex": ((11, 1), ["east", "west"]),
    "half a millimetre outside": ((10 - DEGREES_PER_MILLIMETRE / 2, 0.5), ["west"]),
    "two millimetres outside": ((10 - DEGREES_PER_MILLIMETRE * 2, 0.5), []),
    "in line with an edge but beyond it": ((11, 1.000001), []),
    "on an island in a lagoon": ((21.5, 1.5), ["atoll"]),
    "in the lagoon": ((21.2, 1.5), []),
    "where two polygons of one area overlap": ((22.7, 0.5), ["atoll"]),
    "east of longitude 180": ((-179.5, -40.5), ["seam"]),
    "on longitude 180": ((180, -40.5), ["seam"]),
    "on longitude -180": ((-180, -40.5), ["seam"]),
    "opposite the seam": ((0, -40.5), []),
    "beside an edge along the seam": ((179.999, 5.5), ["cut at the seam"]),
    "below an edge along the seam": ((179.999, 4.9), []),
    "on an edge along the seam": ((-180, 5.5), ["cut at the seam"]),
    "under the bulge of a long arc": ((-70, 63), ["wide"]),
    "below the bulge of a long arc": ((-70, 52), []),
    "at the north pole": ((17, 90), ["north cap"]),
    "near the south pole": ((-100, -89.5), ["south cap"]),
    "between the caps": ((60, 88.2), []),
    "in a repeated area": ((30.5, 0.5), ["twice", "twice"]),
    "in an invalid area": ((40.5, 0.5), []),
    "without a point": ((None, None), []),
}


def get_covering_area_names(spark, areas, points):
    index = AreaIndex.build(
        make_dataframe(spark, areas, "name string, wkt string"), "wkt", ["name"]
    )
    points_df = make_dataframe(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "number long, lon double, lat double",
    )
    names_by_point = dict(
        index.with_covering(points_df, "lon", "lat")
        .select("number", F.sort_array("covering.name"))
        .collect()
    )
    return [names_by_point[i] for i in range(len(points))]


@pytest.fixture(scope="module")
def covers(spark):
    return dict(
        zip(
            COVERS_CASES,
            get_covering_area_names(
                spark, AREAS, [point for point, _ in COVERS_CASES.values()]
            ),
        )
    )


@pytest.mark.parametrize("place", COVERS_CASES)
def test_point_matches_expected_areas(covers, place):
    assert covers[place] == COVERS_CASES[place][1]


def test_ring_larger_than_hemisphere_covers_its_complement(spark):
    longitudes = range(-170, 171, 10)
    ring = wkt_ring(
        *((lon, -60) for lon in longitudes),
        *((lon, 60) for lon in reversed(longitudes)),
    )
    actual = get_covering_area_names(
        spark,
        [("rest", f"POLYGON({ring})")],
        [(0, 0), (0, 70), (0, -70), (175, 0), (-180, 0)],
    )
    assert actual == [[], *[["rest"]] * 4]


def ring_contains_point(ring, point):
    vertices, (position,) = unit_vectors(ring), unit_vectors([point])
    next_vertices = np.roll(vertices, -1, axis=0)
    signed_angles = np.arctan2(
        np.cross(vertices, next_vertices) @ position,
        (vertices * next_vertices).sum(axis=1)
        - (vertices @ position) * (next_vertices @ position),
    )
    return abs(signed_angles.sum()) > math.pi


def test_non_broadcast_join_matches_winding_numbers_on_concave_polygons(
    spark, nothing_is_small
):
    rng = random.Random(7)

    def make_point_near_antimeridian(lon_offset, lat_offset):
        return round((lon_offset + 360) % 360 - 180, 6), round(lat_offset - 44, 6)

    def make_random_ring():
        lon_offset = rng.uniform(-2, 2)
        lat_offset = rng.uniform(-2, 2)
        polar_coords = [
            (step * math.tau / 40, rng.uniform(0.3, 2.5)) for step in range(40)
        ][:: rng.choice([1, -1])]
        return [
            make_point_near_antimeridian(
                lon_offset + radius * math.cos(angle),
                lat_offset + radius * math.sin(angle),
            )
            for angle, radius in polar_coords
        ]

    rings = {f"shape {i}": make_random_ring() for i in range(6)}
    points = [
        make_point_near_antimeridian(rng.uniform(-4, 4), rng.uniform(-4, 4))
        for _ in range(1500)
    ]
    actual = get_covering_area_names(
        spark,
        [(name, f"POLYGON({wkt_ring(*ring)})") for name, ring in rings.items()],
        points,
    )
    assert actual == [
        [name for name, ring in rings.items() if ring_contains_point(ring, point)]
        for point in points
    ]


def test_non_broadcast_join_spreads_skewed_points_across_partitions(
    spark, nothing_is_small
):
    index = AreaIndex.build(
        make_dataframe(spark, AREAS[:2], "name string, wkt string"), "wkt", ["name"]
    )
    points_df = spark.range(3000, numPartitions=12).selectExpr(
        "array(10.2D, 0D, NULL)[int(id % 3)] AS lon", "0.2D AS lat"
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = index.with_covering(points_df, "lon", "lat").select(
            "lon", "covering.name", F.spark_partition_id()
        )
        rows = result_df.collect()
    assert Counter((lon, *names) for lon, names, _ in rows) == {
        (10.2, "west"): 1000,
        (0,): 1000,
        (None,): 1000,
    }
    assert all(
        len({partition_id for lon, _, partition_id in rows if lon == skewed_lon}) > 1
        for skewed_lon in (10.2, 0, None)
    )
