"""Energy calculations shared by all models: vehicle demand and charger supply in kWh."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeatlas.functions.decimals import (
    to_unscaled_integer,
    power_of_ten,
    product,
    divide_half_up,
)
from chargeatlas.functions.months import days_in_month
from chargeatlas.settings import ASSUMPTION_SCALES

KWH_TYPE = "decimal(24,2)"
KW_TYPE = "decimal(24,2)"
_RATE_SCALE = 12


def _compute_rate(
    assumptions: Mapping[str, Column],
    dividend_terms: list[str],
    divisor_terms: list[str],
) -> Column:
    """Divide one product of named assumptions by another, rounding once to 12 decimal places."""
    dividend, divisor = (
        [
            to_unscaled_integer(assumptions[name], ASSUMPTION_SCALES[name])
            for name in names
        ]
        for names in (dividend_terms, divisor_terms)
    )
    scale_diff = sum(ASSUMPTION_SCALES[name] for name in dividend_terms) - sum(
        ASSUMPTION_SCALES[name] for name in divisor_terms
    )
    rate = divide_half_up(
        product(*dividend), product(*divisor, power_of_ten(scale_diff)), _RATE_SCALE
    )
    return rate.try_cast(f"decimal(22,{_RATE_SCALE})")


def _battery_terms(is_hybrid: bool) -> list[str]:
    return ["bev_battery_capacity_kwh", "monthly_distance_km"] + (
        ["phev_capacity_factor"] if is_hybrid else []
    )


def battery_side_kwh(assumptions: Mapping[str, Column], is_hybrid: bool) -> Column:
    """Compute the monthly battery-side kWh per vehicle: battery capacity times the number of full charges."""
    return _compute_rate(
        assumptions, _battery_terms(is_hybrid), ["range_per_charge_km"]
    )


def charger_side_kwh(assumptions: Mapping[str, Column], is_hybrid: bool) -> Column:
    """Compute the monthly kWh that public chargers deliver per vehicle, including charging losses."""
    return _compute_rate(
        assumptions,
        [*_battery_terms(is_hybrid), "public_charging_share"],
        ["range_per_charge_km", "charging_efficiency"],
    )


def vehicle_rates(assumptions: Mapping[str, Column]) -> tuple[Column, Column]:
    """Return the monthly charger-side kWh per BEV and per PHEV, or nulls if range or efficiency is zero."""
    return charger_side_kwh(assumptions, is_hybrid=False), charger_side_kwh(
        assumptions, is_hybrid=True
    )


def fleet_kwh(
    bev_count: Column, phev_count: Column, rates: tuple[Column, Column]
) -> Column:
    """Compute a fleet's monthly demand, rounding once after summing. Return zero if the rates are null."""
    # 14 is the highest count precision at which Spark preserves all 12 decimal places of the product.
    bev_kwh, phev_kwh = (
        count.cast("decimal(14,0)") * rate
        for count, rate in zip((bev_count, phev_count), rates)
    )
    return kwh_or_zero(bev_kwh + phev_kwh)


def output_kwh(
    power_kw: Column, hours_per_day: Column | Decimal, month: Column | str
) -> Column:
    """Compute the monthly kWh delivered by chargers totalling ``power_kw`` that run ``hours_per_day`` every day."""
    monthly_hours = (F.lit(hours_per_day) * days_in_month(month)).cast("decimal(12,2)")
    return (power_kw.try_cast(KW_TYPE) * monthly_hours).try_cast(KWH_TYPE)


def kwh_or_zero(amount: Column) -> Column:
    """Round an amount to two decimal places, replacing null with zero."""
    return F.coalesce(amount.try_cast(KWH_TYPE), F.lit(0))


def supply_ratio(supply_kwh: Column, demand_kwh: Column) -> Column:
    """Divide supply by demand, rounding to eight and then six decimal places. Return null unless demand is positive."""
    ratio = divide_half_up(
        to_unscaled_integer(supply_kwh, 2), to_unscaled_integer(demand_kwh, 2), 8
    )
    return F.when(demand_kwh > 0, ratio.try_cast("decimal(18,6)"))
