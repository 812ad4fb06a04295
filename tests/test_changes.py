"""Tests that incremental merges match a full rebuild regardless of batch order, batch boundaries or replays."""

from datetime import date

import pytest

from chargeatlas.changes import jobs, tables
from chargeatlas.changes.feeds import split_into_batches
from chargeatlas.crosscheck import build_query
from chargeatlas.plans.graph import Models
from chargeatlas.settings import Assumptions
from chargeatlas.sources.tables import BOUNDARIES, Sources
from tests import random_feeds, worked_example
from tests.builders import (
    change_event,
    station_record,
    to_sorted_tuples,
    vehicle,
    write_source_tables,
)
from tests.comparison import assert_matches_sql, recorded_plans


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("feeds"), **random_feeds.TABLES)


@pytest.mark.parametrize(
    "job",
    [jobs.balance_incremental_refresh, jobs.station_history, jobs.demand_as_of_month],
    ids=lambda job: job.__name__,
)
def test_job_matches_sql_on_random_change_feeds(spark, source, job):
    assert_matches_sql(job(spark, source), build_query(job.__name__), source)


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, source, store, nothing_is_small
):
    sources = Sources.in_folder(spark, source)
    register = tables.current_register(store)
    register.start_from(lambda: sources.vehicles)
    for batch_df in reversed(
        split_into_batches(
            sources.vehicle_changes, [date(2024, 5, 1), date(2024, 10, 1)]
        )
    ):
        register.merge(batch_df)
    version_before_replay = store.current(register.table.name)
    register.merge(sources.vehicle_changes)
    assert store.current(register.table.name) == version_before_replay
    assert_matches_sql(
        register.read().drop("vehicle_id"),
        build_query("vehicle_register_merge"),
        source,
    )


def test_station_document_merge_reads_each_batch_once(spark, source, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    sources = Sources.in_folder(spark, source)
    documents = tables.current_documents(store)
    documents.start_from(lambda: sources.stations)
    for batch_df in split_into_batches(sources.station_changes, jobs.HALF_YEAR_CUTOFFS):
        documents.merge(batch_df.mapInArrow(count_rows, batch_df.schema))
    assert rows_read.value == sources.station_changes.count()
    assert_matches_sql(documents.read(), build_query("station_document_merge"), source)


def test_first_merge_does_not_scan_target_table(spark, source, store):
    sources = Sources.in_folder(spark, source)
    register = tables.current_register(store)
    register.start_from(lambda: sources.vehicles)
    with recorded_plans(spark) as plans:
        register.merge(sources.vehicle_changes)
    assert plans[None] and not any(register.table.name in plan for plan in plans[None])


@pytest.mark.parametrize(
    "months", [(), (1, 7, 12)], ids=["one delivery", "empty first and last"]
)
def test_merge_ignores_invalid_duplicate_and_stale_changes(spark, tmp_path, months):
    # These malformed documents are synthetic test data.
    records_without_id = [
        {"station_cols": text} for text in (None, "", '{"OBJECTID": 1', "{}")
    ]
    location_update = change_event(2, "2024-03-01", station_record(1, lon=175))
    changes = [
        location_update,
        location_update,
        change_event(
            1, "2024-02-01", station_record(1), "DELETE", published="2024-09-01"
        ),
        change_event(3, None, station_record(2), "DELETE", published="2024-09-01"),
        change_event(4, "2024-08-01", station_record(3)),
        *(
            change_event(10 + i, f"2024-0{5 + i}-01", row)
            for i, row in enumerate(records_without_id)
        ),
    ]
    snapshot = [
        station_record(1),
        station_record("001"),
        station_record(2),
        station_record(2),
        *records_without_id,
    ]
    source = write_source_tables(
        tmp_path, charging_station=snapshot, charging_station_changes=changes
    )
    merged_df = jobs.station_document_merge(
        spark, source, cuts=[date(2024, month, 1) for month in months]
    )
    assert to_sorted_tuples(merged_df, "station_id", "last_change_id") == [
        (1, 2),
        (2, None),
        (2, None),
        (3, 4),
        *[(None, None)] * 4,
    ]


def test_stale_upsert_does_not_restore_deleted_vehicle_after_compaction(
    spark, tmp_path, store
):
    changes = [
        change_event(2, "2024-03-01", vehicle(7), "DELETE"),
        change_event(1, "2024-02-01", vehicle(7), published="2024-09-01"),
    ]
    source = write_source_tables(
        tmp_path,
        motor_vehicle_raw=[vehicle("007"), vehicle(7), vehicle(8)],
        motor_vehicle_changes=changes,
    )
    sources = Sources.in_folder(spark, source)
    register = tables.current_register(store)
    register.start_from(lambda: sources.vehicles)
    for batch_df in split_into_batches(sources.vehicle_changes, jobs.HALF_YEAR_CUTOFFS):
        register.merge(batch_df)
        register.table.compact()
    assert to_sorted_tuples(register.read(), "objectid") == [("8",)]


def test_incremental_refresh_runs_without_snapshot_and_drops_out_of_range_months(
    spark, tmp_path, store
):
    delete_events = [change_event(1, "2024-01-01", station_record(1), "DELETE")]
    sources = Sources.in_folder(
        spark,
        write_source_tables(
            tmp_path, **worked_example.TABLES, charging_station_changes=delete_events
        ),
    )
    tables.IncrementalBalance(store, Models(sources)).start()
    balance = tables.IncrementalBalance(
        store, Models(Sources(spark, {BOUNDARIES: sources.boundaries}.__getitem__))
    )
    balance.apply(vehicle_changes=None, station_changes=sources.station_changes)
    assert to_sorted_tuples(
        balance.read().filter("tla_name = 'ALPHA'"),
        "month_date",
        "monthly_theoretical_output_kwh",
    ) == [
        (date(2020, 2, 1), 0),
        (date(2020, 3, 1), 22 * 8 * 31),
    ]


def test_existing_dimension_rejects_changed_assumptions(spark, example, store):
    tables.current_ev_dimension(store, Assumptions()).start_from(
        lambda: Sources.in_folder(spark, example).vehicles
    )
    with pytest.raises(ValueError, match="new target"):
        tables.current_ev_dimension(store, Assumptions(bev_battery_capacity_kwh=75))
