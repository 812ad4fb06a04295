"""Tests for planning and estimation jobs whose results cannot be expressed in plain SQL."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from chargeatlas.analytics import jobs, planning, sketches
from chargeatlas.crosscheck import build_query
from chargeatlas.functions.months import MonthRange
from chargeatlas.models.balance import DEMAND_KWH, SUPPLY_KWH, Balance
from chargeatlas.settings import SupplyRules
from tests.builders import (
    make_dataframe,
    to_sorted_tuples,
    vehicle,
    write_source_tables,
)
from tests.comparison import run_sql

OCTOBER = date(2023, 10, 1)
NOVEMBER = date(2023, 11, 1)


def make_balance(spark, rows):
    typed_rows = [
        (name, month, Decimal(demand), Decimal(supply))
        for name, month, demand, supply in rows
    ]
    schema = f"tla_name string, month_date date, {DEMAND_KWH} decimal(24,2), {SUPPLY_KWH} decimal(24,2)"
    return Balance(
        make_dataframe(spark, typed_rows, schema),
        MonthRange(min(row[1] for row in rows), NOVEMBER),
    )


@pytest.mark.parametrize(
    ("regions", "budget"),
    [
        (
            {
                "A": (12000, 0),
                "B": (24000, 0),
                "C": (24000, 0),
                "D": (5, 10**6),
                "E": (0, 0),
                "F": (77777, 31234),
            },
            57,
        ),
        ({"A": (10**20 + 1, 10**20), "B": (10**20, 10**20 - 1)}, 1),
        ({"A": (1, 0)}, 0),
    ],
)
def test_charger_allocation_matches_sequential_greedy_allocation(
    spark, regions, budget
):
    chargers_added = {name: 0 for name, (demand, _) in regions.items() if demand}

    def priority_key(name):
        demand, supply = regions[name]
        return (
            Fraction(supply + chargers_added[name] * 50 * 8 * 30, demand),
            -demand,
            name,
        )

    for _ in range(budget):
        chargers_added[min(chargers_added, key=priority_key)] += 1
    balance = make_balance(
        spark,
        [
            (name, month, *amounts)
            for name, amounts in regions.items()
            for month in (OCTOBER, NOVEMBER)
        ],
    )
    allocation_df = planning.allocate_chargers(balance, budget, SupplyRules())
    assert (
        dict(to_sorted_tuples(allocation_df, "tla_name", "chargers_added"))
        == chargers_added
    )


def test_forecast_preserves_constant_demand_clamps_at_zero_and_requires_two_months(
    spark,
):
    rows = [
        ("FLAT", OCTOBER, "310", 0),
        ("FLAT", NOVEMBER, "310", 300),
        ("FALLING", OCTOBER, 30, 0),
        ("FALLING", NOVEMBER, 20, 0),
    ]
    forecast_df = planning.forecast_demand(make_balance(spark, rows), 24, 3)
    assert to_sorted_tuples(forecast_df.drop("month_date")) == [
        *[
            ("FALLING", 1, 10, 0, True),
            ("FALLING", 2, 0, 0, False),
            ("FALLING", 3, 0, 0, False),
        ],
        *[
            ("FLAT", 1, 310, 310, False),
            ("FLAT", 2, 310, 310, False),
            ("FLAT", 3, 310, 290, True),
        ],
    ]
    assert planning.forecast_demand(make_balance(spark, rows[1::2]), 24, 3).isEmpty()


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    source = str(tables / "sf0.01")
    exact_counts = run_sql(build_query("exact_distinct_fleet"), source).sort_by("name")
    assert to_sorted_tuples(jobs.approx_distinct_fleet(spark, source)) == [
        (
            name,
            row_count,
            pytest.approx(vehicle_count, rel=0.05, abs=2),
            pytest.approx(model_count, rel=0.05, abs=2),
        )
        for name, row_count, vehicle_count, model_count in zip(
            *exact_counts.to_pydict().values()
        )
    ]


def test_incremental_loads_merge_into_stored_sketches_idempotently(
    spark, tmp_path, store
):
    first_source = write_source_tables(
        tmp_path / "first",
        motor_vehicle_raw=[vehicle(1, make="a", model="bc"), vehicle(2, None)],
    )
    second_source = write_source_tables(
        tmp_path / "second",
        motor_vehicle_raw=[vehicle(1, "BETA", make="ab", model="c"), vehicle(1)],
    )
    for source in (first_source, second_source, second_source):
        estimates_df = jobs.approx_distinct_fleet(spark, source, store.root)
    assert to_sorted_tuples(estimates_df) == [
        ("ALPHA", 2, 1, 1),
        ("BETA", 1, 1, 1),
        ("all", 4, 2, 2),
    ]


def test_power_quantile_rank_error_is_within_one_percent(spark):
    rng = np.random.default_rng(12)
    rows = [
        (("A", "B", None)[region_idx], int(kw))
        for region_idx, kw in zip(
            rng.integers(0, 3, 40_000), rng.lognormal(3, 2, 40_000)
        )
    ]
    kw_by_region = defaultdict(list)
    for region, kw in rows:
        for name in (region or "UNMATCHED", "all") if kw else ():
            kw_by_region[name].append(kw)
    actual = to_sorted_tuples(
        sketches.estimate_power_quantiles(
            make_dataframe(spark, rows, "tla_name_key string, operative_kw long")
        )
    )
    assert {row[0]: row[1] for row in actual} == {
        name: len(values) for name, values in kw_by_region.items()
    }
    for name, _, *estimates in actual:
        values = np.array(kw_by_region[name])
        for percentile, estimate in zip(sketches.PERCENTILES, estimates):
            assert estimate in values
            assert (
                100 * (values < estimate).mean() - 1
                <= percentile
                <= 100 * (values <= estimate).mean() + 1
            )


def test_finds_frequent_models_when_cardinality_exceeds_sketch_capacity(spark):
    top_model_counts = {
        ("A:1", "X"): 30_000,
        ("A", ":1X"): 1_000,
        ("Ō", "😀"): 1_001,
        ("B", "JUST TOO RARE"): 790,
    }
    models = [
        *Counter(top_model_counts).elements(),
        *(("TAIL", str(i)) for i in range(100_000 - sum(top_model_counts.values()))),
    ]
    np.random.default_rng(13).shuffle(models)
    rows = [("BEV", f" {make.lower()}", model) for make, model in models] + [
        ("BEV", " ", "X"),
        ("PHEV", "A", None),
    ]
    result_df = sketches.find_frequent_models(
        make_dataframe(
            spark, rows, "ev_type string, vehicle_make string, vehicle_model string"
        ),
        0.01,
    )
    assert to_sorted_tuples(result_df) == [
        ("BEV", *model, pytest.approx(count, abs=200), 100_000)
        for model, count in sorted(top_model_counts.items())
        if count >= 1000
    ]
