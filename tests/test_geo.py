"""Tests comparing distance and topology jobs with brute force on dense clusters, ties and the antimeridian."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from chargeatlas.geo import fast_network, neighbours
from chargeatlas.geo.sites import with_unit_vector
from chargeatlas.operators import proximity
from chargeatlas.operators.proximity import (
    JoinThresholds,
    find_nearest,
    filter_within_distance,
)
from tests import brute_force
from tests.builders import make_dataframe, to_sorted_tuples

MILLIMETRE_KM = 1e-6
KM_PER_DEGREE = math.radians(brute_force.EARTH_RADIUS_KM)
SCHEMA = (
    "station_id long, point_lon double, point_lat double, is_fast boolean, operative_kw long,"
    " station_name string, station_operator string, tla_name_key string"
)


def generate_points():
    rng = random.Random(8)

    def sample_cluster(lon, lat, stddev, count):
        return [
            (
                round((rng.gauss(lon, stddev) + 180) % 360 - 180, 6),
                round(rng.gauss(lat, stddev), 6),
            )
            for _ in range(count)
        ]

    points = (
        sample_cluster(175, -41, 3, 150)
        + sample_cluster(180, -45, 0.012, 120)
        + sample_cluster(170, -40, 0.0004, 80)
    )
    points += [(170.0, -40.0)] * 150
    points += [(180.0, -30.0), (-180.0, -30.0), (0.0, 0.0), (10.0, 90.0), (50.0, 90.0)]
    points += [(160 + step * 0.004, 0.0) for step in range(25)]
    rng.shuffle(points)
    return points


POINTS = generate_points()
DISTANCE_MATRIX_KM = brute_force.distances_km(POINTS, POINTS)
IS_FAST = np.random.default_rng(9).random(len(POINTS)) < 0.3
NAMES = [
    "".join(random.Random(i).choices("abc", k=6 + i % 3)) for i in range(len(POINTS))
]


@pytest.fixture(scope="module")
def stations(spark):
    rows = [
        (
            station_id,
            *point,
            bool(IS_FAST[station_id]),
            station_id % 50,
            NAMES[station_id],
            None,
            "R",
        )
        for station_id, point in enumerate(POINTS)
    ]
    return make_dataframe(spark, rows, SCHEMA)


def test_proximity_searches_stay_exact_when_refining_dense_cells(stations):
    points_df, targets_df = (
        with_unit_vector(stations.filter(predicate)).select("station_id", "x", "y", "z")
        for predicate in ("NOT is_fast", "is_fast")
    )
    thresholds = JoinThresholds(candidates_per_point=75, comparisons=1)
    nearest_km = {
        station_id: DISTANCE_MATRIX_KM[station_id, IS_FAST].min()
        for station_id in np.flatnonzero(~IS_FAST)
    }
    nearest_df = find_nearest(points_df, targets_df, effort=thresholds)
    assert dict(
        to_sorted_tuples(nearest_df, "station_id", "distance_km")
    ) == pytest.approx(nearest_km, abs=1e-8)
    within_distance_df = filter_within_distance(
        points_df, targets_df, 0.4, effort=JoinThresholds(1, 1, points=20)
    )
    assert to_sorted_tuples(within_distance_df, "station_id") == [
        (station_id,) for station_id, distance in nearest_km.items() if distance <= 0.4
    ]


def test_nearest_fast_station_excludes_self_and_breaks_ties_by_smallest_id(stations):
    candidate_km = np.where(
        IS_FAST & ~np.eye(len(POINTS), dtype=bool), DISTANCE_MATRIX_KM, np.inf
    )
    nearest_km = candidate_km.min(axis=1)
    actual = to_sorted_tuples(fast_network.find_nearest_fast_station(stations))
    assert [row[1] for row in actual] == list(
        (candidate_km <= nearest_km[:, None] + MILLIMETRE_KM).argmax(axis=1)
    )
    assert [row[2] for row in actual] == pytest.approx(nearest_km, abs=1e-8)


def test_single_fast_station_has_no_nearest_neighbour(spark):
    rows = [
        (1, 10.0, 0.0, True, 50),
        (2, -170.0, 1.0, False, 7),
        (3, None, None, True, 50),
    ]
    result_df = fast_network.find_nearest_fast_station(
        make_dataframe(spark, rows, SCHEMA)
    )
    assert to_sorted_tuples(result_df) == [
        (1, None, None, None),
        (2, 1, pytest.approx(179 * KM_PER_DEGREE), 50),
    ]


def test_duplicate_pairs_match_brute_force_around_dense_cluster(stations):
    nearby_pairs = (
        (a, b)
        for a, b in combinations(range(len(POINTS)), 2)
        if DISTANCE_MATRIX_KM[a, b] <= 0.05
    )
    expected = [
        (a, b, edit_distance)
        for a, b in nearby_pairs
        if (edit_distance := brute_force.levenshtein_distance(NAMES[a], NAMES[b])) <= 2
    ]
    assert (
        to_sorted_tuples(
            neighbours.find_duplicate_pairs(stations),
            "station_id_a",
            "station_id_b",
            "name_distance",
        )
        == expected
    )


def make_dense_cluster(spark, count):
    """Return rows and a DataFrame of stations at distinct points in a 15 m square, with a common name prefix."""
    rng = random.Random(count)
    points = [
        (174 + grid_idx % 130 / 1e6, -41 + grid_idx // 130 / 1e6)
        for grid_idx in rng.sample(range(130 * 130), count)
    ]
    names = [
        f"Public Charging Station {''.join(rng.choices('abcdefghijklmnopqrstuvwxyz', k=9))}"
        for _ in points
    ]
    rows = [
        (station_id, *point, station_id % 2 == 0, 50, names[station_id], None, "R")
        for station_id, point in enumerate(points)
    ]
    return rows, make_dataframe(spark, rows, SCHEMA).repartition(4)


def count_pairs_per_join_key(left_df, right_df, join_keys):
    count_dfs = (
        df.groupBy(join_keys).count().toDF(*join_keys, name)
        for df, name in ((left_df, "left"), (right_df, "right"))
    )
    return [
        row.left * row.right
        for row in next(count_dfs).join(next(count_dfs), join_keys).collect()
    ]


def test_dense_cluster_search_is_exact_and_subquadratic(spark, monkeypatch):
    original_run = proximity._GridSearch.run
    pair_counts = []

    def run_spy(search):
        join_inputs = original_run(search)
        pair_counts.append(count_pairs_per_join_key(*join_inputs, search.cell_columns))
        return join_inputs

    monkeypatch.setattr(proximity._GridSearch, "run", run_spy)
    fast_network.find_nearest_fast_station(make_dense_cluster(spark, 8000)[1])
    rows, cluster_df = make_dense_cluster(spark, 2000)
    distance_matrix_km = brute_force.distances_km(
        *[[row[1:3] for row in rows]] * 2
    ) + np.diag([np.inf] * len(rows))
    nearest_km = distance_matrix_km[:, ::2].min(axis=1)
    assert [
        row[2]
        for row in to_sorted_tuples(fast_network.find_nearest_fast_station(cluster_df))
    ] == pytest.approx(nearest_km, abs=1e-8)
    assert fast_network.rank_upgrade_candidates(
        cluster_df, 1
    ).first().gap_km == pytest.approx(nearest_km[1::2].max(), abs=MILLIMETRE_KM)
    assert sum(pair_counts[0]) < 8 * sum(pair_counts[1])
    assert all(max(counts) < sum(counts) / 10 for counts in pair_counts)


def test_duplicate_matching_with_common_name_prefix_is_exact_and_subquadratic(
    spark, monkeypatch
):
    original_join = neighbours.salted_join
    pair_counts = []

    def join_spy(probe_df, index_df, *args, **kwargs):
        pair_counts.append(count_pairs_per_join_key(probe_df, index_df, ["key"]))
        return original_join(probe_df, index_df, *args, **kwargs)

    monkeypatch.setattr(neighbours, "salted_join", join_spy)
    neighbours.find_duplicate_pairs(make_dense_cluster(spark, 1200)[1])
    rows, _ = make_dense_cluster(spark, 300)
    for i, (station_id, *fields, name, _, region) in enumerate(rows[:30]):
        rows.append(
            (
                1000 + station_id,
                *fields,
                f"{name[:i]}{name[i + 1 : -2]}#{name[-2:]}",
                None,
                region,
            )
        )
    cluster_df = make_dataframe(spark, rows, SCHEMA)
    expected_df = spark.sql(
        "SELECT a.station_id, b.station_id FROM {crowd} a, {crowd} b"
        " WHERE a.station_id < b.station_id AND levenshtein(a.station_name, b.station_name) <= 2",
        crowd=cluster_df,
    )
    assert to_sorted_tuples(
        neighbours.find_duplicate_pairs(cluster_df), "station_id_a", "station_id_b"
    ) == to_sorted_tuples(expected_df)
    assert (
        expected_df.count() == 30
        and sum(pair_counts[0]) < 6 * sum(pair_counts[1])
        and max(pair_counts[0]) < sum(pair_counts[0]) / 10
    )


def test_site_clusters_match_connected_components(stations):
    clusters = brute_force.connected_components(
        range(len(POINTS)), np.argwhere(DISTANCE_MATRIX_KM <= 0.5)
    )
    expected = [
        (station_id, min(ids), len(ids), sum(member % 50 for member in ids))
        for ids in clusters
        for station_id in ids
    ]
    assert to_sorted_tuples(neighbours.cluster_sites(stations)) == sorted(expected)


def test_min_charging_legs_match_breadth_first_search(stations):
    origin = min(
        np.flatnonzero(IS_FAST), key=lambda station_id: (-(station_id % 50), station_id)
    )
    legs, queue = {origin: 0}, [origin]
    for src in queue:
        for dst in np.flatnonzero((DISTANCE_MATRIX_KM[src] <= 450) & IS_FAST[src]):
            if dst not in legs:
                legs[dst] = legs[src] + 1
                queue.append(dst)
    expected = [
        (station_id, IS_FAST[station_id], origin, legs.get(station_id))
        for station_id in range(len(POINTS))
    ]
    assert (
        to_sorted_tuples(fast_network.compute_min_charging_legs(stations, 450))
        == expected
    )


def test_upgrade_ranking_with_small_shortlist_matches_brute_force(stations):
    is_fast, expected = IS_FAST.copy(), []
    for pick_number in range(1, 21):
        nearest_km = np.where(is_fast, -1, DISTANCE_MATRIX_KM[:, is_fast].min(axis=1))
        selected_id = (nearest_km >= nearest_km.max() - MILLIMETRE_KM).argmax()
        expected.append(
            (pick_number, selected_id, "R", pytest.approx(nearest_km[selected_id]))
        )
        is_fast[selected_id] = True
    assert (
        to_sorted_tuples(
            fast_network.rank_upgrade_candidates(stations, 20, shortlist_size=12)
        )
        == expected
    )


def test_upgrade_ranking_breaks_ties_beyond_shortlist_and_stops_when_exhausted(spark):
    rows = [
        (9, 0.0, 0.0, True),
        *((station_id, 1.0, 0.0, False) for station_id in (4, 3, 2)),
    ]
    result_df = fast_network.rank_upgrade_candidates(
        make_dataframe(spark, rows, SCHEMA), 20, shortlist_size=2
    )
    assert to_sorted_tuples(result_df, "pick_number", "station_id", "gap_km") == [
        (1, 2, pytest.approx(KM_PER_DEGREE)),
        (2, 3, 0),
        (3, 4, 0),
    ]
