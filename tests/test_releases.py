"""Tests for catalog publishing, open table exports, column profiling and release previews."""

import re
from decimal import Decimal

import pyarrow.dataset as ds
import pytest

from chargeatlas.operators import counting
from chargeatlas.plans import jobs
from chargeatlas.plans.graph import (
    BALANCE,
    DIM_CONNECTOR,
    DIM_EV,
    FACT,
    Models,
    ReleaseModels,
)
from chargeatlas.quality.profiling import diff_by_key, profile_columns
from tests import worked_example
from tests.builders import (
    change_event,
    make_dataframe,
    to_sorted_tuples,
    vehicle,
    write_source_tables,
)
from tests.comparison import get_physical_plan, recorded_plans

LARGER_BATTERY = {"bev_battery_capacity_kwh": 90}


def test_published_and_rebuilt_models_are_visible_in_new_session(spark, example):
    published_df = jobs.publish_in_catalog(
        spark, example, schema="lab", overrides=LARGER_BATTERY
    )
    summaries = {row[:2]: row[2:] for row in published_df.collect()}
    assert len(summaries) == 2 * 17 and all(
        summaries[1, model][:4] == summaries[2, model][:4] for _, model in summaries
    )
    assert summaries[1, "stg_vehicle_register"] == ("lab_stage", True, "view", 5, None)
    assert (
        summaries[1, DIM_EV] == ("lab", False, "table", 4, Decimal("214.55"))
        and summaries[2, DIM_EV][-1] == 315
    )
    assert (
        summaries[2, BALANCE][-1]
        == summaries[2, "int_ev_tla_monthly"][-1]
        == 200 + 300 + 300 + 200
    )
    assert summaries[2, FACT][2:] == (
        "view",
        9,
        Decimal("70.68") + Decimal("44.08") + Decimal("65.306667"),
    )


def test_exported_tables_contain_only_current_rows(spark, example, store):
    second_run_df = jobs.publish_open_tables(
        spark, example, store.root, overrides=LARGER_BATTERY
    ).filter("run_number = 2")
    assert to_sorted_tuples(
        second_run_df, "model_name", "row_count", "distinct_keys", "measure_total"
    ) == [
        (DIM_CONNECTOR, 6, 6, 265),
        (DIM_EV, 4, 4, 315),
        (BALANCE, 9, 9, 1000),
    ]
    capacities = ds.dataset(f"{store.root}/{DIM_EV}").to_table()[
        "assumed_bev_battery_capacity_kwh"
    ]
    assert capacities.to_pylist() == [90] * 4


def test_export_does_not_overwrite_versioned_table(spark, store):
    with pytest.raises(ValueError, match="another folder"):
        store.export("numbers", store.write("numbers", spark.range(3)))


def test_release_preview_lists_pending_feed_changes(spark, tmp_path):
    changes = [
        change_event(1, "2024-02-01", vehicle(3), "DELETE"),
        change_event(2, "2024-02-01", vehicle(5, "ELSEWHERE")),
    ]
    tables = worked_example.TABLES | {
        "tla_boundaries_revised": worked_example.TABLES["tla_boundaries_raw"]
    }
    source = write_source_tables(tmp_path, **tables, motor_vehicle_changes=changes)
    assert to_sorted_tuples(jobs.preview_release(spark, source).drop("row_key")) == [
        (DIM_EV, "CHANGED", 1, 1, "tla_name"),
        (DIM_EV, "REMOVED", 1, 0, None),
        (
            BALANCE,
            "CHANGED",
            1,
            1,
            "connector_output_to_ev_input_rate,estimated_ev_demand_kwh,supply_demand_gap_kwh",
        ),
    ]


def test_each_release_build_stages_register_once(spark, example):
    with recorded_plans(spark) as plans:
        jobs.preview_release(spark, example)
    staging_plans = [plan for plan in plans[None] if "trim(motive_power" in plan]
    assert sorted("current_register" in plan for plan in staging_plans) == [False, True]


# Synthetic register rows with missing, duplicate and unparseable values.
EDGE_CASE_PLUG_INS = [
    *(vehicle(vehicle_id, month=2) for vehicle_id in (None, "none", 7, 7, "007")),
    vehicle(8, tla=None, month=2),
    vehicle(9, year=None),
    vehicle(10, " alpha ", " plugin petrol hybrid", month=2),
]
NO_PLUG_INS = [
    vehicle(1, power="PETROL", year=2019),
    vehicle(None, power=None, month=3),
    {},
]


@pytest.mark.parametrize(
    "register",
    [EDGE_CASE_PLUG_INS + NO_PLUG_INS, NO_PLUG_INS, []],
    ids=["odd", "no plug-in", "empty"],
)
def test_single_pass_release_models_match_standard_models(spark, tmp_path, register):
    source = write_source_tables(
        tmp_path, **worked_example.TABLES | {"motor_vehicle_raw": register}
    )
    release_models = ReleaseModels.over(spark, source)
    standard_models = Models.over(spark, source)
    assert release_models.register_months == standard_models.register_months
    for table in (DIM_EV, BALANCE):
        assert release_models.named(table).dtypes == standard_models.named(table).dtypes
        assert to_sorted_tuples(release_models.named(table)) == to_sorted_tuples(
            standard_models.named(table)
        )


def test_diff_compares_rows_as_multisets_and_groups_null_keys(spark):
    common_rows = [(1, "a"), (1, None), (None, "x")]
    before = common_rows + [(2, "b"), (3, None), (None, "y")]
    after = common_rows + [(2, "b"), (2, "b"), (3, ""), (4, "d")]
    assert to_sorted_tuples(
        diff_by_key(
            *(
                make_dataframe(spark, rows, "id long, name string")
                for rows in (before, after)
            ),
            "id",
        )
    ) == [
        ("2", "CHANGED", 1, 2, None),
        ("3", "CHANGED", 1, 1, "name"),
        ("4", "ADDED", 0, 1, None),
        (None, "CHANGED", 2, 1, None),
    ]


def test_profile_orders_values_according_to_column_type(spark):
    rows = [
        (10, "b", 1e-4, None),
        (9, "", -2.5, None),
        (10, "B", None, None),
        (9, "b", None, None),
    ]
    df = make_dataframe(
        spark, rows, "number long, text string, real double, flag boolean"
    )
    assert to_sorted_tuples(
        profile_columns({"full": df, "empty": df.select("text").limit(0)})
    ) == [
        ("empty", "text", 0, 0, 0, None, None, None, 0),
        ("full", "flag", 4, 4, 0, None, None, None, 0),
        ("full", "number", 4, 0, 2, "9", "10", "9", 2),
        ("full", "real", 4, 2, 2, "-2.500000", "0.000100", "-2.500000", 1),
        ("full", "text", 4, 0, 3, "", "b", "b", 2),
    ]


@pytest.mark.parametrize("rows, tasks", [(300, 3), (1200, 12)])
def test_profile_partition_count_scales_with_input_size(
    spark, monkeypatch, rows, tasks
):
    monkeypatch.setattr(counting, "CELLS_PER_TASK", 200)
    profile_df = profile_columns(
        {"model": spark.range(rows, numPartitions=3).selectExpr("id", "'same' AS text")}
    )
    assert re.search(
        rf"hashpartitioning\(number#\d+, value#\d+, {tasks}\)",
        get_physical_plan(profile_df),
    )
    assert to_sorted_tuples(profile_df.drop("model_name")) == [
        ("id", rows, 0, rows, "0", str(rows - 1), "0", 1),
        ("text", rows, 0, 1, "same", "same", "same", rows),
    ]


def test_partial_counts_emit_one_row_per_value_per_chunk(spark, monkeypatch):
    monkeypatch.setattr(counting, "_CHUNK_BYTES", 100_000)
    values_df = spark.range(50_000, numPartitions=1).selectExpr(
        "nullif(id % 2, 0) AS value"
    )
    assert to_sorted_tuples(counting.partial_counts(values_df, ["value"], 2)) == [
        (value, count) for value in (1, None) for count in (5000, 10_000, 10_000)
    ]
