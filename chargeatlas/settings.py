"""Planning assumptions and modelling rules that can be overridden per run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeatlas.functions.months import MonthRange

# Decimal scale of each demand assumption. All use a precision of 10.
ASSUMPTION_SCALES = {
    "bev_battery_capacity_kwh": 2,
    "phev_capacity_factor": 4,
    "monthly_distance_km": 2,
    "range_per_charge_km": 2,
    "charging_efficiency": 4,
    "public_charging_share": 4,
}
PARAMETER_DIGITS = 10

DEFAULT_CALENDAR = MonthRange(date(2015, 10, 1), date(2023, 11, 1))
FAST_CHARGER_KW = 50


def _parse_parameter(name: str, value: object, scale: int) -> Decimal:
    try:
        number = Decimal(str(value)).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        is_valid = abs(number) < 10 ** (PARAMETER_DIGITS - scale)
    except InvalidOperation:
        is_valid = False
    if not is_valid:
        raise ValueError(
            f"{name} must be a number that fits decimal({PARAMETER_DIGITS},{scale}), not {value!r}"
        )
    return number


@dataclass(frozen=True)
class Assumptions:
    """Public charging demand assumptions for a typical plug-in vehicle. Values may be numbers or numeric strings."""

    bev_battery_capacity_kwh: Decimal = Decimal("61.3")
    phev_capacity_factor: Decimal = Decimal("0.5")
    monthly_distance_km: Decimal = Decimal("800")
    range_per_charge_km: Decimal = Decimal("400")
    charging_efficiency: Decimal = Decimal("0.9")
    public_charging_share: Decimal = Decimal("1")

    def __post_init__(self) -> None:
        for name, scale in ASSUMPTION_SCALES.items():
            object.__setattr__(
                self, name, _parse_parameter(name, getattr(self, name), scale)
            )

    @classmethod
    def from_overrides(cls, overrides: Mapping[str, object]) -> Assumptions:
        """Create assumptions from the named overrides, using defaults for the rest."""
        if unknown := sorted(set(overrides) - set(ASSUMPTION_SCALES)):
            raise ValueError(
                f"unknown assumptions {unknown}; choose from {list(ASSUMPTION_SCALES)}"
            )
        return cls(**overrides)

    def columns(self) -> dict[str, Column]:
        """Return the assumptions as decimal literal columns, keyed by name."""
        return {
            name: F.lit(getattr(self, name)).cast(
                f"decimal({PARAMETER_DIGITS},{scale})"
            )
            for name, scale in ASSUMPTION_SCALES.items()
        }


@dataclass(frozen=True)
class SupplyRules:
    """Rules for calculating theoretical supply from connector groups.

    Each flag corrects a known bias in the default calculation:

    * ``weight_by_plugs``: multiply each group's power by its plug count.
    * ``exact_power``: use exact power ratings, e.g. 7.4 kW instead of rounding to 7.
    * ``match_by_key``: join on the region's ASCII key so supply is not dropped when its display name has a macron.
    * ``count_once``: deduplicate stations that are listed more than once or covered by multiple boundaries.
    """

    hours_per_day: Decimal = Decimal("8")
    weight_by_plugs: bool = False
    exact_power: bool = False
    match_by_key: bool = False
    count_once: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(
            self,
            "hours_per_day",
            _parse_parameter("hours_per_day", self.hours_per_day, 2),
        )


SUPPLY_CORRECTIONS = ("weight_by_plugs", "exact_power", "match_by_key", "count_once")
CORRECTED_SUPPLY = SupplyRules(**dict.fromkeys(SUPPLY_CORRECTIONS, True))


@dataclass(frozen=True)
class Settings:
    """Run configuration that, together with the source data, fully determines the model outputs."""

    assumptions: Assumptions = field(default_factory=Assumptions)
    supply_rules: SupplyRules = field(default_factory=SupplyRules)
    calendar: MonthRange = DEFAULT_CALENDAR
    max_demand_months: int = 240
