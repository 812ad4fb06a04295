"""Edge-case tests for column functions. All malformed inputs are synthetic test data."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargeatlas.functions.documents import extract_json_fields
from chargeatlas.functions.energy import fleet_kwh, supply_ratio, vehicle_rates
from chargeatlas.functions.months import MonthRange, month_from_parts, shift_month
from chargeatlas.functions.parsing import (
    to_boolean,
    to_coordinate,
    to_day_first_date,
    to_double,
    to_whole_number,
)
from chargeatlas.functions.text import canonical
from chargeatlas.functions.wkt import parse_rings
from chargeatlas.settings import ASSUMPTION_SCALES, Assumptions
from tests.builders import (
    wkt_box,
    evaluate_column_function,
    make_dataframe,
    wkt_ring,
    to_sorted_tuples,
)

PARSING_CASES = {
    to_whole_number: {
        **dict.fromkeys(
            ["12", " 12 ", "0012", "12.0", "+12", "1.2e1", "11.5", "12."], 12
        ),
        **dict.fromkeys(
            [
                "",
                " ",
                None,
                "#12",
                "\t12",
                "12\n",
                "1 2",
                "１２",
                "12d",
                "1e400",
                "NaN",
                "-",
                ".",
            ]
        ),
        **dict.fromkeys(
            ["1e-10000", "0e50", "-0.0E+123456789012", "5e-99999999999"], 0
        ),
        "1e10000": None,
        "1e-00000": 1,
        "-6.5": -7,
        ".4": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.5": None,
    },
    to_coordinate: {
        "-40.1234565": Decimal("-40.123457"),
        " 1e2": Decimal(100),
        "9999.9999995": None,
        "174,5": None,
        "41° S": None,
    },
    to_double: {
        "-40.1234565001": -40.1234565001,
        "1e999": None,
        "Infinity": None,
        "1f": None,
    },
    to_boolean: {
        **dict.fromkeys(["true", "T ", "Yes", "y", "ON", "1"], True),
        **dict.fromkeys(["FALSE", " f", "no", "N", "off", "0"], False),
        **dict.fromkeys(["", "n/a", "2", "\ttrue", None]),
    },
    to_day_first_date: {
        **dict.fromkeys(["5/3/2020", " 05/03/2020 "], date(2020, 3, 5)),
        **dict.fromkeys(
            [
                "31/02/2020",
                "5/3/20",
                "2020-03-05",
                "5/3/2020 10:00",
                "1/1/0000",
                "soon",
                "",
            ]
        ),
    },
    canonical: {
        " ōtaki ": "ŌTAKI",
        "a  b": "A  B",
        "a\t": "A\t",
        " a": " A",
        "  ": None,
    },
}


@pytest.mark.parametrize("reader", PARSING_CASES, ids=lambda reader: reader.__name__)
def test_parsers_return_converted_value_or_null(spark, reader):
    assert (
        evaluate_column_function(spark, reader, PARSING_CASES[reader])
        == PARSING_CASES[reader]
    )


def test_json_extraction_requires_single_well_formed_object(spark):
    valid_cases = {
        '{"a":1}': "1",
        ' {"a":"x"}\r\n': "x",
        '{"a":1,"a":2}': "2",
        '{"a":1,"a":null}': None,
        '{"A":1}': None,
    }
    valid_cases |= {
        '{"b":[1,{"c":2}],"d":"3,\\"","a":1.50}': "1.50",
        '{"a" : -0E+2 }': "-0E+2",
        '{"a":[1,2]}': "[1,2]",
    }
    valid_cases |= {'{"b":[[[[[[[0.5]]]]]]],"a":0.10}': "0.10"}
    invalid_inputs = [
        '{"a":7},null] junk }',
        '{"a":7},{"a":"1"}] junk }',
        *('{"a":01}', '{"a":1.}', '{"a":-}', "{1:2}"),
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1},null]',
        '[{"a":1}]',
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
    ]
    invalid_inputs += ['{"a":NaN}', '{"a":1,"b":{}', "null", "5", "", None]
    actual = evaluate_column_function(
        spark,
        lambda text: extract_json_fields(text, ["a"]),
        [*valid_cases, *invalid_inputs],
    )
    assert actual == {
        text: (value,) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)


def test_month_from_parts_rolls_over_within_supported_date_range(spark):
    expected = [
        (0, 12, None),
        (0, 13, date(1, 1, 1)),
        (2020, 0, date(2019, 12, 1)),
        (2020, 13, date(2021, 1, 1)),
    ]
    expected += [
        (2020, None, None),
        (9999, 12, date(9999, 12, 1)),
        (9999, 13, None),
        (2**63 - 1, 1, None),
    ]
    date_parts_df = make_dataframe(spark, expected, "year long, month long")
    assert (
        to_sorted_tuples(
            date_parts_df, "*", month_from_parts(F.col("year"), F.col("month"))
        )
        == expected
    )


@given(st.lists(st.integers(0, 40), min_size=4, max_size=4), st.integers(0, 30))
def test_month_range_overlap_matches_set_intersection(offsets, count):
    first, last, other_first, other_last = (
        shift_month(date(2019, 11, 1), offset) for offset in offsets
    )
    intersection = set(range(offsets[0], offsets[1] + 1)) & set(
        range(offsets[2], offsets[3] + 1)
    )
    overlap = MonthRange(first, last).overlap(MonthRange(other_first, other_last))
    assert len(overlap.head(count)) == min(len(intersection), count)


def test_polygon_wkt_requires_all_rings_to_be_valid(spark):
    square = wkt_box(0, 0, 1, 1)
    long_ring = wkt_ring(*((step / 1e4, step % 2) for step in range(50_000)))
    ring_counts = {
        f"POLYGON{ring_list}": 1
        for ring_list in (
            f"({square})",
            f"({long_ring})",
            "((0 0,1e0 0,+1. .5,0.0 -0))",
        )
    }
    ring_counts |= {
        f" polygon\n( {square} ,{square} )\t": 2,
        f"MultiPolygon (({square}, {square}), ({square}))": 3,
    }
    invalid_inputs = [
        "POLYGON EMPTY",
        "POLYGON((0 0, 1 0, 0 0))",
        "POLYGON((0 0, 1 0, 1 1, 0 1))",
        f"LINESTRING{square}",
        None,
    ]
    invalid_inputs += [
        f"POLYGON({wkt_box(0, 0, 181, 1)})",
        f"POLYGON({square}, {wkt_box(0, 0, 1, 91)})",
        f"POLYGON({square}) x",
    ]
    invalid_inputs += [
        f"POLYGON({square}",
        f"MULTIPOLYGON({square})",
        "POLYGON((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
    ]
    actual = evaluate_column_function(
        spark,
        lambda text: F.array_size(parse_rings(text)),
        [*ring_counts, *invalid_inputs],
    )
    assert actual == ring_counts | dict.fromkeys(invalid_inputs)


def round_half_up(value: Fraction, scale: int) -> Fraction:
    return Fraction(int(value * 10**scale + Fraction(1, 2)), 10**scale)


def test_vehicle_rates_have_no_intermediate_rounding(spark):
    rng = random.Random(1)
    scenarios = [
        [
            Decimal(rng.randint(1000, 99999)).scaleb(-scale)
            for scale in ASSUMPTION_SCALES.values()
        ]
        for _ in range(200)
    ]
    scenarios_df = make_dataframe(
        spark,
        scenarios,
        ", ".join(
            f"{name} decimal(10,{scale})" for name, scale in ASSUMPTION_SCALES.items()
        ),
    )
    for row in scenarios_df.select(
        "*", *vehicle_rates({name: F.col(name) for name in ASSUMPTION_SCALES})
    ).collect():
        (
            capacity,
            phev_factor,
            distance,
            range_per_charge,
            efficiency,
            share,
            bev_rate,
            phev_rate,
        ) = map(Fraction, row)
        exact_rate = capacity * distance / range_per_charge / efficiency * share
        assert (bev_rate, phev_rate) == (
            round_half_up(exact_rate, 12),
            round_half_up(exact_rate * phev_factor, 12),
        )


def test_fleet_demand_keeps_precision_for_large_fleet_and_is_zero_for_zero_divisor(
    spark,
):
    def compute_demand(assumptions):
        return fleet_kwh(F.lit(10**12), F.lit(1), vehicle_rates(assumptions.columns()))

    demand_cols = map(
        compute_demand,
        (
            Assumptions(),
            Assumptions(range_per_charge_km=0),
            Assumptions(charging_efficiency=0),
        ),
    )
    assert to_sorted_tuples(spark.range(1), *demand_cols) == [
        (Decimal("136222222222290.11"), 0, 0)
    ]


def test_supply_ratio_rounds_to_eight_then_six_decimals(spark):
    cases = [
        ("1", "0", None),
        ("2", "3", "0.666667"),
        ("495", "1e9", "0.000001"),
        ("494999999999", "1e18", "0"),
    ]
    expected = [tuple(value and Decimal(value) for value in case) for case in cases]
    amounts_df = make_dataframe(
        spark, expected, "supply decimal(24,2), demand decimal(24,2)"
    )
    assert (
        to_sorted_tuples(
            amounts_df, "*", supply_ratio(F.col("supply"), F.col("demand"))
        )
        == expected
    )


@pytest.mark.parametrize(
    "overrides",
    [
        {"speed": 1},
        *(
            {"charging_efficiency": invalid_value}
            for invalid_value in ("high", "nan", None, 1e9)
        ),
    ],
)
def test_rejects_invalid_assumption_overrides(overrides):
    with pytest.raises(ValueError):
        Assumptions.from_overrides(overrides)
