"""Data quality check definitions for the warehouse models."""

from __future__ import annotations

from chargeatlas.functions.connectors import STATUSES
from chargeatlas.models.balance import DEMAND_KWH, SUPPLY_KWH
from chargeatlas.models.stations import MAPPING_STATUSES
from chargeatlas.models.vehicles import EV_TYPES, PLUG_IN_POWERS
from chargeatlas.plans.graph import BALANCE, DIM_CONNECTOR, DIM_EV
from chargeatlas.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
)
from chargeatlas.settings import ASSUMPTION_SCALES

_MONTH_NUMBERS = tuple(range(1, 13))
_STATUS_FLAGS = ("active_connector", "negative_connector", "unknown_status")
_REGION_KEY = ("stg_tla_boundaries", "tla_name_key")


def _model_checks(
    model: str,
    keys: tuple[str, ...] = (),
    required: tuple[str, ...] = (),
    **allowed: tuple,
) -> list[Check]:
    """Build the not-null, uniqueness and accepted-values checks for a model.

    Each column in ``keys`` must be non-null and unique individually, not as part of a composite key.
    ``allowed`` maps column names to their accepted values.
    """
    return [
        *(Check(model, column, NOT_NULL) for column in keys + required),
        *(Check(model, column, UNIQUE) for column in keys),
        *(
            Check(model, column, ACCEPTED_VALUES, values)
            for column, values in allowed.items()
        ),
    ]


DECLARED_CHECKS = (
    *_model_checks("stg_vehicle_register", keys=("vehicle_id",)),
    *_model_checks(
        "stg_charging_stations",
        keys=("station_id", "station_global_id"),
        required=(
            "latitude",
            "longitude",
            "first_operation_date",
            "first_operational_month",
        ),
    ),
    Check(
        "stg_charging_stations", "station_geography", NOT_NULL, expression="point_lon"
    ),
    *_model_checks("charging_station_10", keys=("station_id",)),
    *_model_checks(
        "int_ev_select",
        keys=("vehicle_id",),
        required=("first_registration_month_date", "ev_type"),
        motive_power=PLUG_IN_POWERS,
        ev_type=EV_TYPES,
    ),
    *_model_checks(
        "int_month_spine",
        keys=("month_date", "month_end_date", "month_key"),
        required=("year_number", "month_number"),
        month_number=_MONTH_NUMBERS,
    ),
    *_model_checks(
        "int_charging_connectors_disassembly",
        keys=("connector_config_id",),
        required=(
            "station_id",
            "first_operational_month",
            "connector_group_number",
            "connector_raw",
            "current_type",
            "power_kw",
            "connector_type",
            "connector_status",
            "connector_count",
        ),
    ),
    *_model_checks(
        "int_status_of_connector",
        keys=("connector_config_id",),
        required=("first_operational_month", *_STATUS_FLAGS),
        **dict.fromkeys(_STATUS_FLAGS, (0, 1)),
    ),
    *_model_checks(
        "int_charging_stations_tla",
        keys=("station_id", "station_global_id"),
        required=("mapping_status",),
        mapping_status=MAPPING_STATUSES,
    ),
    Check(
        "int_charging_stations_tla",
        "tla_code",
        RELATIONSHIPS,
        parent=("stg_tla_boundaries", "tla_code"),
    ),
    *_model_checks(
        "int_count_monthly_output",
        required=(
            "month_date",
            "tla_name",
            "station_count",
            "active_connector_count",
            SUPPLY_KWH,
        ),
    ),
    *_model_checks(
        "int_ev_tla_monthly",
        required=(
            "tla_name",
            "month_date",
            "new_bev_count",
            "new_phev_count",
            "cumulative_bev_count",
            "cumulative_phev_count",
            "cumulative_bev_equivalent_count",
            "new_ev_demand_kwh",
            DEMAND_KWH,
            *(f"assumed_{name}" for name in ASSUMPTION_SCALES),
        ),
    ),
    *_model_checks(BALANCE, keys=("rate_sk",), required=("tla_name", "month_date")),
    *_model_checks(
        DIM_CONNECTOR,
        keys=("connector_key", "connector_config_id"),
        required=("station_id",),
    ),
    *_model_checks(
        DIM_EV,
        keys=("vehicle_id",),
        required=(
            "ev_type",
            "first_registration_month_date",
            "first_registration_year",
            "first_registration_month",
            "assumed_bev_battery_capacity_kwh",
            "assumed_phev_capacity_factor",
            "assumed_monthly_distance_km",
            "assumed_range_per_charge_km",
            "vehicle_capacity_factor",
            "assumed_battery_capacity_kwh",
        ),
        ev_type=EV_TYPES,
    ),
)

# Checks on source values and the region name join keys that the balance depends on. Failures do not block publishing.
ADVISORY_CHECKS = (
    *_model_checks("stg_vehicle_register", first_registration_month=_MONTH_NUMBERS),
    *_model_checks(
        "int_charging_connectors_disassembly",
        connector_status=STATUSES,
        current_type=("AC", "DC"),
    ),
    Check("int_ev_select", "tla_name", RELATIONSHIPS, parent=_REGION_KEY),
    Check(
        "int_count_monthly_output",
        "tla_name",
        RELATIONSHIPS,
        parent=_REGION_KEY,
        expression="upper(tla_name)",
    ),
)


def checks_of_kind(kind: str) -> list[Check]:
    """Return all declared and advisory checks of the given kind."""
    return [check for check in DECLARED_CHECKS + ADVISORY_CHECKS if check.kind == kind]
