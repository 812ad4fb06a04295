"""Model tests against a hand-computed example and edge-case input rows."""

from datetime import date
from decimal import Decimal

import pytest

from chargeatlas.models import jobs
from chargeatlas.models.balance import DEMAND_KWH, GAP_KWH, RATIO, SUPPLY_KWH
from chargeatlas.models.demand import count_registrations, demand_facts
from chargeatlas.models.profiles import RejectedDocumentsError
from chargeatlas.models.supply import monthly_capacity
from chargeatlas.plans.graph import Models
from chargeatlas.settings import DEFAULT_CALENDAR, SupplyRules
from chargeatlas.sources.tables import BOUNDARIES, STATIONS
from tests.builders import (
    boundary,
    wkt_box,
    connector_group,
    station_record,
    to_sorted_tuples,
    vehicle,
    write_source_tables,
)
from tests.comparison import get_physical_plan

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def models(spark, example):
    return Models.over(spark, example)


def test_balance_matches_worked_example(models):
    expected = {
        (region, month): ("0", "0", "0", None)
        for region in ("BROKEN", "OTAKI")
        for month in (JANUARY, FEBRUARY, MARCH)
    }
    expected |= {
        ("ALPHA", JANUARY): ("136.22", "14136", "13999.78", "103.773308"),
        ("ALPHA", FEBRUARY): ("204.33", "13224", "13019.67", "64.718837"),
        ("ALPHA", MARCH): ("204.33", "19592", "19387.67", "95.884109"),
        ("OTAKI", MARCH): ("136.22", "0", "-136.22", "0"),
    }
    assert to_sorted_tuples(
        models.balance.rows,
        "tla_name",
        "month_date",
        DEMAND_KWH,
        SUPPLY_KWH,
        GAP_KWH,
        RATIO,
    ) == [
        (*key, *(amount and Decimal(amount) for amount in amounts))
        for key, amounts in sorted(expected.items())
    ]


def test_fact_is_sorted_by_ratio_descending_with_nulls_last(models):
    fact_rows = models.fact.collect()
    assert fact_rows[0].rate_sk == "0ee7d921d0f33f90a1023c7bf6b432e5"
    assert [(row.tla_display_name, row.month_date.month) for row in fact_rows] == [
        *[("Alpha", 1), ("Alpha", 3), ("Alpha", 2), ("Ōtaki", 3)],
        *[("Broken", 1), ("Broken", 2), ("Broken", 3), ("Ōtaki", 1), ("Ōtaki", 2)],
    ]


def test_supply_starts_at_first_station_opening_per_region(models):
    assert to_sorted_tuples(models.supply.groupBy("tla_name").count()) == [
        ("Alpha", 47),
        ("UNMATCHED", 46),
        ("Ōtaki", 45),
    ]


def test_calendar_range_and_month_attributes(models):
    months = to_sorted_tuples(models.months)
    assert (len(months), months[0][0], months[-1][0]) == (
        98,
        date(2015, 10, 1),
        date(2023, 11, 1),
    )
    assert (FEBRUARY, date(2020, 2, 29), 202002, 2020, 2, "Feb", 29) in months


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            SupplyRules(weight_by_plugs=True),
            {"Alpha": 129, "UNMATCHED": 0, "Ōtaki": 25},
        ),
        (
            SupplyRules(exact_power=True),
            {"Alpha": Decimal("79.4"), "UNMATCHED": 0, "Ōtaki": 25},
        ),
        (SupplyRules(match_by_key=True), {"ALPHA": 79, "UNMATCHED": 0, "OTAKI": 25}),
    ],
)
def test_each_supply_rule_applies_independently(models, rules, expected):
    capacity_df = monthly_capacity(
        models.openings_under(rules), DEFAULT_CALENDAR
    ).filter("month_date = '2020-03-01'")
    assert dict(to_sorted_tuples(capacity_df, "tla_name", "operative_kw")) == expected


def test_register_is_column_pruned_and_partially_aggregated_before_single_shuffle(
    models,
):
    plan = get_physical_plan(count_registrations(demand_facts(models.vehicles)))
    assert (
        "ReadSchema: struct<tla:string,motive_power:string,first_nz_registration_year:string,first_nz_reg"
        in plan
    )
    assert plan.count("- Exchange") == 1 and "partial_count" in plan


def test_station_matching_parses_json_once_without_shuffle_or_python_udf(
    spark, models, store
):
    store.write(STATIONS, models.sources.stations.repartition(4))
    store.write(BOUNDARIES, models.sources.boundaries)
    plan = get_physical_plan(Models.over(spark, store.root).matched_stations)
    assert plan.count("from_json") == 1
    assert not any(
        operator in plan
        for operator in ("- Exchange", "Python", "NestedLoop", "Cartesian")
    )


def test_single_small_station_file_is_repartitioned(models):
    plan = get_physical_plan(models.matched_stations)
    assert (
        plan.count("from_json")
        == plan.count("- Exchange")
        == plan.count("RoundRobinPartitioning")
        == 1
    )


def test_supply_fans_out_on_duplicate_ids_and_is_null_until_first_power_rating(
    spark, tmp_path
):
    regions = [
        boundary(name, wkt_box(west, 0, west + 1, 1))
        for west, name in enumerate(["Twice", "Moved", "Unrated"])
    ]
    stations = [
        *[station_record(1, 0.5, 0.5, groups=[connector_group(10)])] * 2,
        station_record(2, 1.5, 0.5, "1/2/2020", [connector_group(1)]),
        station_record(2, 9, 9, "1/1/2020", []),
        station_record(3, 2.5, 0.5, "1/1/2020", [connector_group("?")]),
        station_record(4, 2.5, 0.5, "1/2/2020", [connector_group(50, "Planned")]),
        station_record(None, 0.5, 0.5),
        station_record(5, 0.5, 0.5, opened=None),
        station_record(6, 0.5, 0.5, groups=[]),
    ]
    supply_df = jobs.regional_supply(
        spark,
        write_source_tables(
            tmp_path, tla_boundaries_raw=regions, charging_station=stations
        ),
    )
    assert [
        tuple(row) for row in supply_df.filter("month_date < '2020-03-01'").collect()
    ] == [
        (JANUARY, "Moved", 1, 1, 8 * 31),
        (FEBRUARY, "Moved", 1, 2, 2 * 8 * 29),
        (JANUARY, "Twice", 1, 8, 80 * 8 * 31),
        (FEBRUARY, "Twice", 1, 8, 80 * 8 * 29),
        (JANUARY, "UNMATCHED", 1, 1, 8 * 31),
        (FEBRUARY, "UNMATCHED", 1, 2, 2 * 8 * 29),
        (JANUARY, "Unrated", 1, 1, None),
        (FEBRUARY, "Unrated", 2, 1, 0),
    ]


@pytest.mark.parametrize(
    ("opening_years", "months"), [([], 0), ([2030, 2031], 0), ([1980, 2030], 240)]
)
def test_demand_covers_first_240_months_of_source_overlap(
    spark, tmp_path, opening_years, months
):
    source = write_source_tables(
        tmp_path,
        motor_vehicle_raw=[
            vehicle(1, power="PETROL", year=1990),
            vehicle(2, year=2023),
        ],
        charging_station=[
            station_record(None, opened=f"1/1/{year}") for year in opening_years
        ],
    )
    assert (
        to_sorted_tuples(jobs.regional_demand(spark, source), "tla_name", DEMAND_KWH)
        == [("ALPHA", 0)] * months
    )


def test_lenient_staging_cleans_values_and_keeps_invalid_rows(spark, tmp_path):
    documents = [
        station_record(1, 76.088402, 90, NAME=" ", GlobalID=" "),
        station_record(2, 10, 90.000001, "31/02/2020", NAME=" Depot "),
        station_record(160478, 76.088402, 0),
        {"station_cols": None},
    ]
    staged_df = jobs.stg_charging_stations(
        spark, write_source_tables(tmp_path, charging_station=documents)
    )
    columns = (
        "station_id",
        "station_name",
        "station_global_id",
        "point_lon",
        "first_operational_month",
    )
    assert to_sorted_tuples(staged_df, *columns) == [
        (1, None, "", 76.088402, JANUARY),
        (2, "Depot", "G-2", None, None),
        (160478, None, "G-160478", 176.088402, JANUARY),
        (None, None, None, None, None),
    ]


def test_connector_lists_are_parsed_by_position(spark, tmp_path):
    connector_lists = [
        [f"{connector_group(7.4)}, {connector_group(22)}"],
        ["{}", "{ac, 22KW, t2, status: operative, count:2.5}"],
        [connector_group("7,4")],
    ]
    source = write_source_tables(
        tmp_path,
        charging_station=[
            station_record(station_id, groups=groups)
            for station_id, groups in enumerate(connector_lists)
        ],
    )
    groups_df = jobs.connector_groups(spark, source)
    assert to_sorted_tuples(
        groups_df,
        "connector_config_id",
        "power_kw",
        "connector_status",
        "connector_count",
    ) == [
        ("0-1", 7, "OPERATIVE", None),
        ("1-1", None, None, None),
        ("1-2", 22, "OPERATIVE", 3),
        ("2-1", 7, "CCS", None),
    ]


def test_strict_profiles_quarantine_unparseable_documents(spark, tmp_path, store):
    documents = [
        *[
            station_record(
                1,
                groups=[
                    connector_group(50),
                    connector_group(7.4),
                    connector_group("?", count=""),
                ],
            )
        ]
        * 2,
        station_record(2, groups=[connector_group(50, "operative")]),
        station_record(3, opened="31/02/2020", is24Hours=""),
        {"station_cols": "[]"},
    ]
    source = write_source_tables(tmp_path, charging_station=documents)
    profiles_df = jobs.strict_station_profiles(spark, source, store.root)
    columns = ("station_id", "avg_kw_for_operative", "operative_connector_count")
    assert to_sorted_tuples(profiles_df, *columns) == [(1, Decimal("28.5"), 6)]
    assert to_sorted_tuples(store.read("rejected_station_profiles"), "reason") == [
        ("not_an_object",),
        ("unreadable_first_operational_date,unreadable_is_24_hours",),
    ]
    with pytest.raises(RejectedDocumentsError):
        jobs.strict_station_profiles(spark, source, store.root, fail_on_rejects=True)
