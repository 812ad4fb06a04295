"""Tests for fitted models: held-out accuracy, optimality and behaviour on degenerate input."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargeatlas.learning import jobs
from chargeatlas.learning.adoption import fit_logistic
from chargeatlas.learning.zones import assign_service_zones
from tests.brute_force import unit_vectors
from tests.builders import (
    boundary,
    wkt_box,
    change_event,
    make_dataframe,
    connector_group,
    station_record,
    to_sorted_tuples,
    vehicle,
    write_source_tables,
)

COUNTS = st.sampled_from([0, 0, 1, 2, 50, 10**6])


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(-97, 0),
        st.tuples(COUNTS, COUNTS).filter(any),
        min_size=1,
        max_size=12,
    )
)
def test_logistic_fit_returns_maximum_likelihood_estimate_iff_it_exists(
    counts_by_month,
):
    times, (successes, failures) = (
        np.array(list(counts_by_month), float),
        np.array(list(counts_by_month.values()), float).T,
    )
    intercept, slope = fit_logistic(times, successes + failures, successes)
    time_diff_signs = {
        np.sign(success_time - failure_time)
        for success_time in times[successes > 0]
        for failure_time in times[failures > 0]
    }
    assert (slope is not None) == ({-1, 1} <= time_diff_signs)
    if slope is not None:
        residuals = successes - (successes + failures) * np.exp(
            -np.logaddexp(0, -intercept - slope * times)
        )
        assert [residuals.sum(), residuals @ times] == pytest.approx([0, 0], abs=1e-4)


def test_adoption_curves_pass_through_two_observed_shares(spark, tmp_path):
    def make_cohort(region, year, ev_count, non_ev_count):
        return [
            vehicle(1, region, power, year, 11)
            for power in ["ELECTRIC"] * ev_count + ["PETROL"] * non_ev_count + [None]
        ]

    vehicles = [
        *make_cohort("Fit", 2021, 1, 4),
        *make_cohort("Fit", 2023, 3, 3),
        *make_cohort("Fit", 2010, 9, 0),
        *make_cohort("Other", 2022, 1, 1),
    ]
    vehicles += [*make_cohort("Split", 2021, 0, 2), *make_cohort("Split", 2023, 2, 0)]
    source = write_source_tables(
        tmp_path,
        motor_vehicle_raw=vehicles,
        tla_boundaries_raw=map(boundary, ["Empty", "Fit", "Split"]),
    )
    assert to_sorted_tuples(jobs.ev_adoption_curve(spark, source)) == [
        ("EMPTY", 0, 0, None, None, None),
        ("FIT", 11, 4, *map(pytest.approx, (np.log(4) / 24, 0.5, 0.8))),
        ("SPLIT", 4, 2, None, None, None),
    ]


def test_motive_power_imputation_beats_baseline_on_held_out_vehicles(
    spark, tables, store
):
    predictions_pdf = jobs.motive_power_imputation(
        spark, str(tables / "sf0.001"), store.root
    ).toPandas()
    metrics = store.read("motive_power_validation").first()
    assert (
        metrics.held_out_rows > 1000
        and metrics.error_rate <= 0.6 * metrics.baseline_error_rate
    )
    probabilities = predictions_pdf[["p_bev", "p_phev", "p_other"]]
    assert len(predictions_pdf) == 6000 and np.allclose(probabilities.sum(axis=1), 1)
    assert (
        probabilities.idxmax(axis=1)
        == "p_" + predictions_pdf.predicted_class.str.lower()
    ).all()


def test_identical_features_give_identical_probabilities_regardless_of_label(
    spark, tmp_path
):
    vehicles = [
        vehicle(vehicle_id, power=power)
        for vehicle_id, power in enumerate(["ELECTRIC", "ELECTRIC", "PETROL", None])
    ]
    predictions_df = jobs.motive_power_imputation(
        spark, write_source_tables(tmp_path, motor_vehicle_raw=vehicles)
    )
    assert len(set(to_sorted_tuples(predictions_df, "p_bev", "p_phev", "p_other"))) == 1


def test_connector_power_imputation_beats_median_baseline_on_held_out_stations(
    spark, tables, store
):
    groups_pdf = jobs.connector_power_imputation(
        spark, str(tables / "sf0.01"), store.root
    ).toPandas()
    metrics = store.read("connector_power_validation").first()
    assert (
        metrics.held_out_groups > 200
        and metrics.mean_absolute_error_kw <= 0.65 * metrics.baseline_error_kw
    )
    assert groups_pdf.predicted_kw.between(
        groups_pdf.power_kw.min(), groups_pdf.power_kw.max()
    ).all()
    assert (
        groups_pdf.power_kw.isna().any()
        and (
            groups_pdf.filled_kw == groups_pdf.power_kw.fillna(groups_pdf.predicted_kw)
        ).all()
    )


def compute_service_zones(spark, points):
    stations_df = make_dataframe(
        spark,
        [(station_id, *point) for station_id, point in enumerate(points)],
        "station_id long, point_lon double, point_lat double",
    )
    return assign_service_zones(stations_df, 20).toPandas().sort_values("station_id")


def test_zones_across_antimeridian_are_compact_and_converged(spark):
    rng = np.random.default_rng(14)
    points = np.column_stack(
        [(rng.uniform(-6, 6, 900) + 360) % 360 - 180, rng.uniform(-48, -36, 900)]
    ).tolist()
    points += [[177.0, -40.0]] * 450
    zones_pdf = compute_service_zones(spark, points)
    positions = unit_vectors(points)
    centroids = unit_vectors(zones_pdf[["centre_lon", "centre_lat"]])
    squared_distances = ((positions - centroids) ** 2).sum(axis=1)

    def compute_min_inertia(vectors):
        return 2 * len(vectors) - 2 * np.linalg.norm(vectors.sum(axis=0))

    assert zones_pdf.zone_id.nunique() == 20
    assert (
        zones_pdf.groupby("zone_id").station_id.transform("min") == zones_pdf.zone_id
    ).all()
    assert squared_distances == pytest.approx(
        ((positions[:, None] - np.unique(centroids, axis=0)) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (
        sum(
            compute_min_inertia(positions[zones_pdf.zone_id == zone_id])
            for zone_id in set(zones_pdf.zone_id)
        )
        >= 0.99 * squared_distances.sum()
    )
    assert squared_distances.sum() <= 0.08 * compute_min_inertia(positions)


def test_assigns_one_zone_per_distinct_point_when_fewer_points_than_zones(spark):
    zones_pdf = compute_service_zones(
        spark, [(180.0, 1.0), (-180.0, 1.0), (5.0, 5.0), (5.000001, 5.0), (5.0, 5.0)]
    )
    assert list(zones_pdf.zone_id) == [0, 0, 2, 3, 2]


def test_only_injected_anomalies_are_flagged_for_review(spark, tmp_path):
    rng = np.random.default_rng(15)
    normal_stations = [
        station_record(
            station_id,
            *rng.normal(5, 0.05, 2).round(5),
            groups=[connector_group(20 + station_id % 9)],
        )
        for station_id in range(200)
    ]
    edge_case_stations = [
        station_record(200, 5, 5, groups=[connector_group(5000)]),
        station_record(201, 9.5, 9.5),
        station_record(202, 5, 95),
    ]
    edge_case_stations += [
        station_record(203, 5, 5, groups=[connector_group(2)]),
        station_record(204, 5, 5, groups=[connector_group(22, "Inoperative")]),
    ]
    changes = [
        change_event(i, f"2024-03-01 10:{i:02}", normal_stations[0]) for i in range(50)
    ]
    source = write_source_tables(
        tmp_path,
        tla_boundaries_raw=[boundary("Alpha", wkt_box(0, 0, 10, 10))],
        charging_station=normal_stations + edge_case_stations,
        charging_station_changes=[
            *changes,
            change_event(99, "2024-05-01", station_record(1, 6, 6)),
            *[change_event(98, "2024-05-01", normal_stations[2])] * 40,
        ],
    )
    flagged_df = (
        jobs.station_anomaly_scores(spark, source)
        .select("station_id", "review_reason")
        .dropna()
    )
    expected_reasons = {
        0: "churn",
        1: "movement",
        200: "power",
        201: "position",
        202: "no_region",
        203: "power",
    }
    assert to_sorted_tuples(flagged_df) == list(expected_reasons.items())
