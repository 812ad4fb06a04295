"""Tests that source data is never silently dropped or altered. All malformed documents are synthetic."""

from decimal import Decimal

import pyarrow.parquet as pq

from chargeatlas.analytics.jobs import approx_distinct_fleet
from chargeatlas.models import jobs
from chargeatlas.plans.graph import Models
from chargeatlas.quality.jobs import conversion_losses
from chargeatlas.settings import Settings
from chargeatlas.sources.files import load_station_lines
from chargeatlas.sources.store import TableStore
from chargeatlas.sources.tables import VEHICLES
from tests import worked_example
from tests.builders import (
    boundary,
    connector_group,
    source_table,
    station_record,
    to_sorted_tuples,
    vehicle,
    write_source_tables,
)

HIGH_PRECISION_JSON = (
    '{"OBJECTID":9007199254740993.0,"NAME":1.50,"latitude":-40.12345649999999999,'
    f'"connectorsList":"{connector_group()}"}}'
)
WRAPPER_CLOSING_JSON = (
    f'{{"OBJECTID":7,"connectorsList":"{connector_group()}"}},null] junk }}'
)


def test_summaries_track_source_file_changes_across_equivalent_paths(
    spark, tmp_path, store
):
    source = write_source_tables(tmp_path / "source", without=VEHICLES)
    vehicles_dir = tmp_path / f"source/{VEHICLES}.parquet"
    vehicles_dir.mkdir()

    def get_totals_after_write(file_stem, vehicle_ids, source_path=source):
        if file_stem:
            pq.write_table(
                source_table(VEHICLES, map(vehicle, vehicle_ids)),
                vehicles_dir / f"{file_stem}.parquet",
            )
        return (
            approx_distinct_fleet(spark, source_path, store.root)
            .filter("district_name = 'all'")
            .first()[1:3]
        )

    assert get_totals_after_write("first", [0]) == (1, 1)
    assert get_totals_after_write("second", range(49)) == (50, 49)
    assert get_totals_after_write(None, [], f"file://{source}/../source/") == (50, 49)
    assert get_totals_after_write("second", range(100, 109)) == (10, 10)
    assert get_totals_after_write(
        None,
        [],
        write_source_tables(tmp_path / "other", motor_vehicle_raw=[vehicle(0)]),
    ) == (11, 10)


def test_reads_all_appended_source_batches(spark, store):
    for vehicle_ids in ([1, 2], [3, 4]):
        store.append(
            VEHICLES,
            spark.createDataFrame(source_table(VEHICLES, map(vehicle, vehicle_ids))),
        )
    assert jobs.stg_vehicle_register(spark, store.root).count() == 4


def test_reader_resolves_latest_commit(spark, store):
    draft = store.draft("numbers", spark.range(1))
    reader = TableStore(spark, store.root)
    for commit_number in range(1, 24):
        store.publish(draft, number=commit_number)
        assert (
            TableStore(spark, store.root).notes("numbers")
            == reader.notes("numbers")
            == {"number": commit_number}
        )


def test_max_demand_months_warns_on_truncation_and_is_configurable(
    spark, tmp_path, caplog
):
    early_rows = {
        "charging_station": [station_record(9, opened="1/1/1990")],
        VEHICLES: [vehicle(9, "ALPHA", "PETROL", 1985)],
    }
    tables = {
        name: rows + early_rows.get(name, [])
        for name, rows in worked_example.TABLES.items()
    }
    source = write_source_tables(tmp_path, **tables)
    assert (
        Models.over(spark, source, Settings(max_demand_months=400)).demand.count()
        == 2 * 363
        and not caplog.text
    )
    assert jobs.regional_demand(spark, source).count() == 2 * 240
    assert "stops at 2009-12-01 although the sources share 363 months" in caplog.text


def test_json_parsing_preserves_numeric_precision_and_rejects_wrapper_injection(
    spark, tmp_path, store
):
    documents = [HIGH_PRECISION_JSON, WRAPPER_CLOSING_JSON]
    source = write_source_tables(
        tmp_path, charging_station=[{"station_cols": text} for text in documents]
    )
    assert to_sorted_tuples(
        jobs.stg_charging_stations(spark, source),
        "station_id",
        "station_name",
        "latitude",
    ) == [
        (2**53 + 1, "1.50", Decimal("-40.123456")),
        (None, None, None),
    ]
    assert to_sorted_tuples(
        jobs.strict_station_profiles(spark, source), "station_id", "station_name"
    ) == [(2**53 + 1, "1.50")]
    (tmp_path / "lines.json").write_text("\n".join(documents))
    loaded_df = load_station_lines(store, str(tmp_path / "lines.json"))
    assert dict(loaded_df.collect()) == {
        HIGH_PRECISION_JSON: True,
        WRAPPER_CLOSING_JSON: False,
    }


def test_conversion_losses_reconcile_with_staging_null_counts(spark, tmp_path):
    stations = [
        station_record("#1"),
        station_record(
            None, groups=[connector_group("7;4"), connector_group(count="two"), "{}"]
        ),
        {"station_cols": "{cut"},
    ]
    regions = [boundary("A", boundary_year=year) for year in ("2023", " ", "n/a")]
    source = write_source_tables(
        tmp_path, charging_station=stations, tla_boundaries_raw=regions
    )
    losses = {
        row.field_name: row[2:] for row in conversion_losses(spark, source).collect()
    }
    assert losses["OBJECTID"] == (3, 1, 1, 1)
    assert (
        losses["connectorsList.power_kw"]
        == losses["connectorsList.connector_count"]
        == (4, 1, 1, 0)
    )
    assert losses["boundary_year"] == (3, 1, 1, 0)
    groups = jobs.connector_groups(spark, source).collect()
    for column in (
        "current_type",
        "power_kw",
        "connector_type",
        "connector_status",
        "connector_count",
    ):
        assert sum(losses[f"connectorsList.{column}"][1:]) == sum(
            row[column] is None for row in groups
        )
