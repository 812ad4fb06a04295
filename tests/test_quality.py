"""Test data quality checks, quarantines, audits and repairs on injected errors. All malformed data is synthetic."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from chargeatlas.operators import counting
from chargeatlas.quality import jobs
from chargeatlas.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    find_violations,
    find_offending_rows,
    summarise,
)
from tests.builders import (
    boundary,
    wkt_box,
    make_dataframe,
    connector_group,
    station_record,
    to_sorted_tuples,
    vehicle,
    write_source_tables,
)

ALPHA = [boundary("Alpha", wkt_box(174, -41, 175, -40))]


def test_failure_counts_for_each_check_type(spark):
    models = {
        "child": make_dataframe(
            spark, zip(["a", "a", "a", "", "", "B", None, None]), "code string"
        ),
        "parent": make_dataframe(spark, zip(["a", "a", "b", None]), "code string"),
        "empty": make_dataframe(spark, [], "code string"),
    }
    checks = [
        Check("child", "code", NOT_NULL),
        Check("child", "code", UNIQUE),
        Check("child", "code", ACCEPTED_VALUES, allowed=("a", "b")),
        Check("child", "code", RELATIONSHIPS, parent=("parent", "code")),
        Check("empty", "code", NOT_NULL),
    ]
    violations_df = find_violations(models, checks)
    assert to_sorted_tuples(summarise(violations_df, checks).drop("column_name")) == [
        ("child", ACCEPTED_VALUES, 2, False),
        ("child", NOT_NULL, 2, False),
        ("child", RELATIONSHIPS, 3, False),
        ("child", UNIQUE, 2, False),
        ("empty", NOT_NULL, 0, True),
    ]
    failed_row_counts_df = (
        find_offending_rows(models, checks, violations_df).groupBy("check_name").count()
    )
    assert dict(to_sorted_tuples(failed_row_counts_df)) == {
        ACCEPTED_VALUES: 3,
        NOT_NULL: 2,
        RELATIONSHIPS: 3,
        UNIQUE: 5,
    }


@pytest.mark.parametrize("rows, tasks", [(600, 6), (1500, 15)])
def test_check_partition_count_scales_with_key_count(spark, monkeypatch, rows, tasks):
    monkeypatch.setattr(counting, "VALUES_PER_TASK", 100)
    models = {
        "model": spark.range(rows, numPartitions=3).selectExpr(
            f"nullif(id % {rows - 5}, 0) AS key"
        )
    }
    checks = [Check("model", "key", NOT_NULL), Check("model", "key", UNIQUE)]
    violations_df = find_violations(models, checks)
    assert violations_df.rdd.getNumPartitions() == tasks
    assert to_sorted_tuples(
        summarise(violations_df, checks), "check_name", "failures"
    ) == [(NOT_NULL, 2), (UNIQUE, 4)]


def test_duplicate_key_detection_uses_more_partitions_for_large_register(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(counting, "VALUES_PER_TASK", 1000)
    register = [
        *map(vehicle, range(3000)),
        vehicle("007"),
        *[vehicle(8, power="PETROL")] * 500,
        *[vehicle(None)] * 2,
    ]
    source = write_source_tables(
        tmp_path, motor_vehicle_raw=register, tla_boundaries_raw=ALPHA
    )
    duplicates_df = jobs.repeated_keys(spark, source)
    assert duplicates_df.rdd.getNumPartitions() >= 10
    assert to_sorted_tuples(duplicates_df.drop("column_name")) == [
        ("dim_ev", "7", 2),
        ("int_ev_select", "7", 2),
        ("stg_vehicle_register", "7", 2),
        ("stg_vehicle_register", "8", 501),
    ]


@pytest.fixture
def small_files_are_split(spark):
    spark.conf.set("spark.sql.files.openCostInBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_rows_per_scan_task_are_bounded_for_large_register(
    spark, tmp_path, monkeypatch, small_files_are_split
):
    observation = Observation()

    def spy_partial_counts(df, keys, max_values):
        numbered_df = df.withColumn(
            "place_in_task", F.monotonically_increasing_id() % 2**33 + 1
        )
        observed_df = numbered_df.observe(
            observation, F.max("place_in_task").alias("most_keys")
        )
        return counting.partial_counts(
            observed_df.drop("place_in_task"), keys, max_values
        )

    monkeypatch.setattr(counting, "VALUES_PER_TASK", 2000)
    monkeypatch.setattr("chargeatlas.quality.checks.partial_counts", spy_partial_counts)
    register = [
        vehicle(vehicle_id, power="PETROL")
        for vehicle_id in [*range(20_000), 0, 10_000, 0]
    ]
    source = write_source_tables(
        tmp_path, motor_vehicle_raw=register, tla_boundaries_raw=ALPHA
    )
    assert to_sorted_tuples(
        jobs.repeated_keys(spark, source), "repeated_value", "row_count"
    ) == [("0", 3), ("10000", 2)]
    assert observation.get["most_keys"] <= 3000
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_every_vehicle_is_either_accepted_or_quarantined(
    spark, tmp_path, store, nothing_is_small
):
    register = [
        vehicle(1),
        vehicle(2),
        vehicle("2.0", month=13),
        vehicle(None, None, " ", None),
        vehicle("x", "Alpha\t"),
    ]
    source = write_source_tables(
        tmp_path, motor_vehicle_raw=register, tla_boundaries_raw=ALPHA * 2
    )
    assert to_sorted_tuples(
        jobs.vehicle_quarantine(spark, source, store.root), "objectid", "reasons"
    ) == [
        ("2", "repeated_id"),
        ("2.0", "repeated_id,bad_month"),
        ("x", "bad_id,unknown_region"),
        (None, "bad_id,bad_month,unknown_region,no_motive_power"),
    ]
    assert to_sorted_tuples(store.read("accepted_vehicles"), "vehicle_id") == [(1,)]


def test_every_station_is_either_accepted_or_quarantined(spark, tmp_path, store):
    documents = [
        station_record(1),
        station_record(2, GlobalID=""),
        station_record(2, lat=91, GlobalID=" "),
        {"station_cols": "{}"},
        {"station_cols": "{"},
    ]
    quarantined_df = jobs.station_quarantine(
        spark, write_source_tables(tmp_path, charging_station=documents), store.root
    )
    assert to_sorted_tuples(quarantined_df, "reasons") == [
        ("bad_id,no_global_id,no_point,bad_date",),
        ("not_an_object",),
        ("repeated_id,repeated_global_id",),
        ("repeated_id,repeated_global_id,no_point",),
    ]
    assert to_sorted_tuples(store.read("accepted_stations"), "station_id") == [(1,)]


def test_schema_drift_handles_types_escapes_and_duplicate_keys(spark, tmp_path):
    json_documents = [
        r'{"NAME":1,"NAME":"1","ab\"":[{"x":1}],"":{"y":1,"y":"\\"}}',
        '{"NAME":"true","name":true,"n":null,"m":-1e3}',
        "[{}]",
    ]
    source = write_source_tables(
        tmp_path,
        charging_station=[{"station_cols": document} for document in json_documents],
    )
    assert to_sorted_tuples(
        jobs.station_schema_drift(spark, source).drop("source_table")
    ) == [
        ("", "object", 1, False),
        ("NAME", "string", 2, True),
        ('ab"', "array", 1, False),
        ("m", "number", 1, False),
        ("n", "null", 1, False),
        ("name", "boolean", 1, False),
    ]


def test_latest_applicable_correction_is_applied_without_chaining(spark, tmp_path):
    field_changes = [
        ("latitude", "1", "2"),
        ("latitude", "1.0", "3"),
        ("latitude", "3", "4"),
        ("latitude", "1", "tbc"),
        ("Longitude", "5", "6"),
    ]
    corrections = [
        {
            "correction_id": correction_id,
            "objectid": "07",
            "field_name": field,
            "old_value": old,
            "new_value": new,
        }
        for correction_id, (field, old, new) in enumerate(field_changes)
    ]
    source = write_source_tables(
        tmp_path,
        charging_station=[station_record(7, 5, 1), station_record(8, 5, 1)],
        station_corrections=corrections,
    )
    assert to_sorted_tuples(jobs.corrected_coordinates(spark, source)) == [
        (7, 1, 5, 3, 5, 1, None),
        (8, 1, 5, 1, 5, None, None),
    ]


def test_connector_groups_are_recovered_from_malformed_list(spark, tmp_path):
    malformed_list = f"{connector_group('7,4')}, {{ac, 22KW, Type 2, own cable, status: planned}} junk {{}}"
    repaired_df = jobs.connector_list_repair(
        spark,
        write_source_tables(
            tmp_path, charging_station=[station_record(1, groups=[malformed_list])]
        ),
    )
    assert to_sorted_tuples(
        repaired_df.withColumn("power_kw", repaired_df.power_kw.cast("string")).drop(
            "station_id"
        )
    ) == [
        (1, "DC", "7.40", "CCS", "OPERATIVE", 1),
        (2, "AC", "22.00", "Type 2, own cable", "PLANNED", None),
        (3, None, None, None, None, None),
    ]


def test_each_coordinate_entry_error_is_repaired(spark, tmp_path):
    points = [
        (174.5, -40.5),
        (-40.5, 174.5),
        (174.5, 40.5),
        (74.5, -40.5),
        (534.5, -40.5),
        (9999.9, 0),
        (None, 0),
    ]
    documents = [
        station_record(station_id, *point) for station_id, point in enumerate(points)
    ]
    repairs_df = jobs.station_coordinate_repair(
        spark,
        write_source_tables(
            tmp_path, charging_station=documents, tla_boundaries_raw=ALPHA
        ),
    )
    expected_repairs = enumerate(
        ["SWAP", "FLIP_LATITUDE", "ADD_100", "SUBTRACT_360"], 1
    )
    assert to_sorted_tuples(repairs_df.drop("latitude", "longitude")) == [
        *(
            (station_id, repair, -40.5, 174.5, "ALPHA")
            for station_id, repair in expected_repairs
        ),
        (5, "NONE", None, None, None),
    ]
