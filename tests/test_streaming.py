"""Test that each streaming job matches its batch result despite out-of-order input and mid-batch failures."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chargeatlas.crosscheck import build_query
from chargeatlas.plans.graph import Models
from chargeatlas.sources.store import TableStore
from chargeatlas.sources.tables import VEHICLES, SourceError
from chargeatlas.streaming import jobs
from chargeatlas.streaming.base import UpdatingJob
from chargeatlas.streaming.feed import read_feed, replay
from chargeatlas.streaming.jobs import STREAM_JOBS
from chargeatlas.streaming.register import LiveBalance, VehicleChangeLog
from chargeatlas.streaming.stations import RegionCapacity, StationBursts, StationOutages
from tests import random_feeds
from tests.builders import (
    change_event,
    source_table,
    station_record,
    to_sorted_tuples,
    vehicle,
    write_source_tables,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    recorded_plans,
    run_sql,
)


class FailAfterCommitStore(TableStore):
    """Table store that fails right after its first commit, before the stream can checkpoint the batch."""

    def publish(self, version, **notes):
        super().publish(version, **notes)
        raise InterruptedError


def run_with_a_stop(job_type, models, folder: Path):
    spark = models.sources.spark
    rows = list(random_feeds.TABLES[job_type.feed])
    random.Random(17).shuffle(rows)
    (folder / "feed").mkdir()

    def write_and_process_batch(batch_index, store_type):
        pq.write_table(
            source_table(job_type.feed, rows[batch_index::3]),
            folder / "feed" / f"{batch_index}.parquet",
        )
        job = job_type(store_type(spark, str(folder / "store")), models)
        job.catch_up(
            read_feed(spark, str(folder / "feed"), job.feed, files_per_batch=1)
        )
        return job

    write_and_process_batch(0, TableStore)
    if issubclass(job_type, UpdatingJob):
        with pytest.raises(StreamingQueryException):
            write_and_process_batch(1, FailAfterCommitStore)
    else:
        write_and_process_batch(1, TableStore)
    return write_and_process_batch(2, TableStore)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("feeds"), **random_feeds.TABLES)


@pytest.fixture(scope="module")
def finished(spark, source, tmp_path_factory):
    models = Models.over(spark, source)
    with pytest.MonkeyPatch.context() as patcher, ThreadPoolExecutor(4) as pool:
        # Lower the threshold so the outage log is compacted within three batches.
        patcher.setattr(StationOutages, "max_log_folders", 2)
        return {
            job: pool.submit(
                run_with_a_stop, job, models, tmp_path_factory.mktemp(job.name)
            )
            for job in STREAM_JOBS
        }


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda job: job.name)
def test_streaming_result_matches_batch_result(finished, source, job):
    query = build_query("regional_balance" if job is LiveBalance else job.name)
    assert_matches_sql(finished[job].result().result(), query, source)


def test_every_change_is_either_logged_or_quarantined_once(finished):
    change_log = finished[VehicleChangeLog].result()
    change_ids = [
        row.change_id
        for df in (change_log.result(), change_log.quarantine())
        for row in df.collect()
    ]
    assert sorted(change_ids) == sorted(
        {change["change_id"] for change in random_feeds.TABLES[change_log.feed]}
    )


INCREMENTAL_CASES = [
    (job, first_files) for job in STREAM_JOBS for first_files in (1, 2, 6)
]


def run_on_a_growing_source(spark, job, first_files, folder: Path):
    source = write_source_tables(
        folder / "source", **random_feeds.TABLES, without=job.feed
    )
    feed_dir = Path(source, f"{job.feed}.parquet")
    rows = random_feeds.TABLES[job.feed]
    feed_dir.mkdir()
    for file_indices in (range(first_files), range(first_files, 8)):
        for file_index in file_indices:
            pq.write_table(
                source_table(job.feed, rows[file_index::8]),
                feed_dir / f"{file_index}.parquet",
            )
        result_df = getattr(jobs, job.name)(
            spark, source, str(folder / "store"), batches=1
        )
    return result_df.toArrow()


@pytest.fixture(scope="module")
def grown(request, spark, tmp_path_factory):
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "grown" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(
                run_on_a_growing_source, spark, *case, tmp_path_factory.mktemp("grown")
            )
            for case in cases
        }


@pytest.mark.parametrize(
    "case", INCREMENTAL_CASES, ids=lambda case: f"{case[0].name}-from-{case[1]}"
)
def test_files_added_between_runs_are_ingested_exactly_once(grown, source, case):
    query = build_query("regional_balance" if case[0] is LiveBalance else case[0].name)
    assert_same_rows(grown[case].result(), run_sql(query, source))


def test_backfill_runs_in_batches_and_is_idempotent(spark, source, store):
    for source_path in (source, f"{source}/"):
        bursts_df = jobs.station_bursts(spark, source_path, store.root, batches=2)
        assert store.notes(StationBursts.name)["batch"] == 1
    assert store.unused_paths(f"{StationBursts.name}_batches") == []
    assert_matches_sql(bursts_df, build_query("station_bursts"), source)


@pytest.mark.parametrize(
    "job", [RegionCapacity, StationOutages, StationBursts], ids=lambda job: job.name
)
def test_single_station_batch_pushes_filter_down_to_all_history_scans(
    spark, source, tmp_path, store, job
):
    feed_dir = tmp_path / "feed"
    job_instance = job(store, Models.over(spark, source))
    feed_dir.mkdir()
    for batch_index in range(3):
        batch_table = source_table(
            job.feed,
            [
                change_event(
                    batch_index, f"2024-01-0{batch_index + 1}", station_record(77)
                )
            ],
        )
        pq.write_table(batch_table, feed_dir / f"{batch_index}.parquet")
        with recorded_plans(spark) as plans:
            job_instance.start(
                read_feed(spark, str(feed_dir), job.feed)
            ).awaitTermination()
    scans = [
        line for plan in plans[None] for line in plan.splitlines() if "FileScan" in line
    ]
    history_scans = [scan for scan in scans if "(1 paths)" not in scan]
    assert history_scans and all(
        "EqualTo(station_id,77)" in scan for scan in history_scans
    )


def test_overwritten_register_is_rejected_to_avoid_double_counting(
    spark, tmp_path, store
):
    replay(
        store,
        write_source_tables(tmp_path, motor_vehicle_raw=[vehicle(1)]),
        VEHICLES,
        batches=1,
    )
    with pytest.raises(SourceError, match="replaced"):
        replay(
            store,
            write_source_tables(tmp_path, motor_vehicle_raw=[vehicle(1), vehicle(2)]),
            VEHICLES,
            batches=1,
        )


def test_new_file_with_old_modification_time_is_not_skipped(
    spark, source, tmp_path, store
):
    job = VehicleChangeLog(store, Models.over(spark, source))
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for file_index, mtime in enumerate([1_700_000_000, 1_000_000_000]):
        pq.write_table(
            source_table(
                job.feed, [change_event(file_index, "2024-01-01", vehicle(1))]
            ),
            feed_dir / f"{file_index}.parquet",
        )
        os.utime(feed_dir / f"{file_index}.parquet", (mtime, mtime))
        change_log_df = job.catch_up(read_feed(spark, str(feed_dir), job.feed))
    assert to_sorted_tuples(change_log_df, "change_id") == [(0,), (1,)]
