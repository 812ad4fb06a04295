"""SQL definitions of the two vehicle register models, for use as catalog views that avoid copying the register."""

from __future__ import annotations

from chargeatlas.functions.parsing import (
    ZERO_OR_UNDERFLOW_PATTERN,
    BOUNDED_EXPONENT_NUMBER_PATTERN,
)
from chargeatlas.models.vehicles import BATTERY_POWER, BEV, HYBRID_POWER, PHEV


def _whole_number_sql(column: str) -> str:
    rounded = f"CASE WHEN {column} RLIKE r'{BOUNDED_EXPONENT_NUMBER_PATTERN}' THEN try_cast({column} AS decimal(19,0)) END"
    return f"try_cast(coalesce({rounded}, CASE WHEN {column} RLIKE r'{ZERO_OR_UNDERFLOW_PATTERN}' THEN 0 END) AS long)"


def staged_vehicles_sql(register_table: str) -> str:
    """Return the SQL equivalent of ``stage_vehicles``."""
    month_index = (
        "try_add(try_multiply(first_registration_year, 12), first_registration_month)"
    )
    return f"""
        SELECT *, CASE WHEN {month_index} BETWEEN 13 AND 120000
            THEN add_months(DATE '0001-01-01', try_cast({month_index} - 13 AS int)) END AS first_registration_month_date
        FROM (
            SELECT {_whole_number_sql("objectid")} AS vehicle_id,
                upper(nullif(trim(tla), '')) AS district_name,
                upper(nullif(trim(motive_power), '')) AS motive_power,
                {_whole_number_sql("first_nz_registration_year")} AS first_registration_year,
                {_whole_number_sql("first_nz_registration_month")} AS first_registration_month,
                make AS vehicle_make, model AS vehicle_model, vehicle_type, vehicle_usage
            FROM {register_table})"""


def plug_ins_sql(vehicles_table: str) -> str:
    """Return the SQL equivalent of ``select_evs``."""
    return f"""
        SELECT vehicle_id, district_name AS tla_name, first_registration_month_date, motive_power,
            if(motive_power = '{BATTERY_POWER}', '{BEV}', '{PHEV}') AS ev_type,
            vehicle_make, vehicle_model, vehicle_type, vehicle_usage
        FROM {vehicles_table}
        WHERE motive_power IN ('{BATTERY_POWER}', '{HYBRID_POWER}')"""
