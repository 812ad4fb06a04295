"""Strictly typed station profiles: a document with a failed cast is rejected instead of having the value nulled."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.connectors import array_sum
from chargeatlas.functions.decimals import INTEGER_DECIMAL_TYPE, divide_half_up
from chargeatlas.functions.parsing import (
    Converter,
    to_boolean,
    to_day_first_date,
    to_decimal,
    to_double,
    to_whole_number,
)
from chargeatlas.models.stations import parse_documents
from chargeatlas.operators.frames import evaluate_once, named
from chargeatlas.operators.lineage import materialise

# Maps each profile column to its JSON key and converter. String columns have no converter and pass through.
_PROFILE_FIELDS: dict[str, tuple[str, Converter | None]] = {
    "station_id": ("OBJECTID", to_whole_number),
    "station_name": ("NAME", None),
    "station_address": ("ADDRESS", None),
    "latitude": ("latitude", to_double),
    "longitude": ("longitude", to_double),
    "operator": ("OPERATOR", None),
    "owner": ("OWNER", None),
    "car_park_count": ("carParkCount", to_whole_number),
    "connectors": ("connectorsList", None),
    "current_type": ("currentType", None),
    "first_operational_date": ("dateFirstOperational", to_day_first_date),
    "has_carpark_cost": ("hasCarparkCost", to_boolean),
    "has_charging_cost": ("hasChargingCost", to_boolean),
    "has_tourist_attraction": ("hasTouristAttraction", to_boolean),
    "is_24_hours": ("is24Hours", to_boolean),
    "max_time_limit": ("maxTimeLimit", None),
    "connector_count": ("numberOfConnectors", to_whole_number),
    "global_id": ("GlobalID", None),
}
# Match an operative group in a connector list (case-sensitive). The group's first number is its power in kW.
_OPERATIVE_GROUP_PATTERN = r"\{[^}]*Status: Operative[^}]*\}"
_NUMBER_PATTERN = r"[0-9]+\.?[0-9]*"


class RejectedDocumentsError(ValueError):
    """Raised when documents fail validation in a run that allows no rejections."""


class StrictParseResult(NamedTuple):
    """Typed rows for the valid documents, and the rejected documents with their rejection reasons."""

    accepted: DataFrame
    rejected: DataFrame


def _validate_documents(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast the fields of each parsed ``document`` and add a rejection ``reason``, which is empty for valid rows."""
    document = F.col("document")
    values = {}
    errors = [F.when(document.isNull(), "not_an_object")]
    for name, (key, convert) in _PROFILE_FIELDS.items():
        values[name] = convert(document[key]) if convert else document[key]
        if convert:
            errors.append(
                F.when(document[key].isNotNull() & F.isnull(name), f"unreadable_{name}")
            )
    typed_df = parsed_df.select("document", *passthrough_columns, *named(values))
    return typed_df.withColumn("reason", evaluate_once(F.concat_ws(",", *errors)))


def select_valid_profiles(parsed_df: DataFrame) -> DataFrame:
    """Return typed rows for the already parsed documents that pass validation."""
    return _validate_documents(parsed_df).filter("reason = ''").select(*_PROFILE_FIELDS)


def parse_strict(raw: DataFrame) -> StrictParseResult:
    """Split documents into typed rows and rejected ``(station_cols, reason)`` rows."""
    is_valid = F.col("reason") == ""
    rejected_text = F.when(~is_valid, F.col("station_cols")).alias("station_cols")
    validated_df = materialise(
        _validate_documents(parse_documents(raw), "station_cols").select(
            *_PROFILE_FIELDS, "reason", rejected_text
        )
    )
    return StrictParseResult(
        validated_df.filter(is_valid).select(*_PROFILE_FIELDS),
        validated_df.filter(~is_valid).select("station_cols", "reason"),
    )


def build_operative_profiles(accepted_df: DataFrame) -> DataFrame:
    """Return each distinct profile that has operative groups, with the count and mean kW of those groups.

    Groups are pre-aggregated within each document, so a wide row is shuffled once instead of once per group.
    """
    powers = F.transform(
        F.regexp_extract_all("connectors", F.lit(_OPERATIVE_GROUP_PATTERN), 0),
        lambda group: to_decimal(
            F.regexp_extract(group, _NUMBER_PATTERN, 0), 19, 0
        ).try_cast("long"),
    )
    mean_kw = divide_half_up(
        F.col("total_kw"), F.col("rated_groups").cast(INTEGER_DECIMAL_TYPE), 1
    )
    return (
        accepted_df.filter(F.col("connectors").rlike(_OPERATIVE_GROUP_PATTERN))
        .withColumn("powers", powers)
        .groupBy(*_PROFILE_FIELDS)
        .agg(
            F.sum(array_sum(F.col("powers"), INTEGER_DECIMAL_TYPE)).alias("total_kw"),
            F.sum(F.size(F.array_compact("powers"))).alias("rated_groups"),
            F.sum(F.size("powers")).alias("operative_connector_count"),
        )
        .select(
            *_PROFILE_FIELDS,
            mean_kw.cast("decimal(20,1)").alias("avg_kw_for_operative"),
            "operative_connector_count",
        )
    )
