"""Tests for the warehouse's register views and for resuming an interrupted build."""

from pathlib import Path

import pytest
from chargeatlas.models.register_views import plug_ins_sql, staged_vehicles_sql
from chargeatlas.plans import jobs
from chargeatlas.plans.graph import BALANCE, DIM_CONNECTOR, DIM_EV, Models
from chargeatlas.plans.warehouse import STORED_TABLES, Warehouse
from chargeatlas.sources.store import TableStore
from tests import worked_example
from tests.builders import to_sorted_tuples, vehicle, write_source_tables


def get_current_versions(store):
    return {table: store.current(table) for table in STORED_TABLES}


def test_register_sql_views_match_dataframe_models(spark, tmp_path):
    numeric_edge_cases = [
        "0012",
        " 6.5 ",
        "0",
        "13",
        "2022.0",
        "9999",
        "0e50",
        "1e400",
        "\t1",
        "",
        None,
        2**63 - 1,
        2**63,
    ]
    register = [
        vehicle(year, " é ", " electric", year, month)
        for year in numeric_edge_cases
        for month in numeric_edge_cases
    ]
    register += [
        vehicle(1, " ", power) for power in ("PLUGIN PETROL HYBRID", "PETROL", "", None)
    ]
    models = Models.over(
        spark, write_source_tables(tmp_path, motor_vehicle_raw=register)
    )
    staging_sql = staged_vehicles_sql(f"parquet.`{tmp_path}/motor_vehicle_raw.parquet`")
    for query, model_df in (
        (staging_sql, models.vehicles),
        (plug_ins_sql(f"({staging_sql})"), models.evs),
    ):
        assert (spark.sql(query).dtypes, to_sorted_tuples(spark.sql(query))) == (
            model_df.dtypes,
            to_sorted_tuples(model_df),
        )


def test_interrupted_build_resumes_without_rebuilding_completed_tables(
    spark, tmp_path, store, monkeypatch
):
    source = write_source_tables(tmp_path, **worked_example.TABLES)
    original_publish = TableStore.publish

    def fail_before_connector_publish(self, version, **notes):
        if version.table == DIM_CONNECTOR:
            raise InterruptedError
        return original_publish(self, version, **notes)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(TableStore, "publish", fail_before_connector_publish)
        jobs.resume_warehouse(spark, source, store.root)
    assert [table for table in STORED_TABLES if store.exists(table)] == [DIM_EV]

    assert to_sorted_tuples(jobs.resume_warehouse(spark, source, store.root)) == [
        (DIM_CONNECTOR, 2, 6),
        (DIM_EV, 1, 4),
        (BALANCE, 2, 9),
    ]
    completed_versions = get_current_versions(store)
    jobs.resume_warehouse(spark, source, store.root)
    assert get_current_versions(store) == completed_versions

    write_source_tables(tmp_path, motor_vehicle_raw=[vehicle(1)])
    Warehouse(spark, source, store).finish([DIM_EV])
    assert (store.notes(DIM_EV)["run"], store.read(DIM_EV).count()) == (3, 1)
