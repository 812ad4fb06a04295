"""Transform charging station JSON documents into typed rows, region mappings and the station dimension."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.functions.connectors import (
    ConnectorGroup,
    parse_connector_groups,
    filter_operative_groups,
    array_sum,
)
from chargeatlas.functions.documents import extract_json_fields
from chargeatlas.functions.parsing import (
    Converter,
    to_boolean,
    to_coordinate,
    to_day_first_date,
    to_whole_number,
)
from chargeatlas.functions.sphere import is_valid_coordinate
from chargeatlas.functions.text import clean, trimmed_upper
from chargeatlas.operators.covers import AreaIndex
from chargeatlas.operators.frames import named
from chargeatlas.settings import FAST_CHARGER_KW

MATCHED, UNMATCHED = MAPPING_STATUSES = ("MATCHED", "UNMATCHED")

# Maps each staging column to its JSON key and converter.
_STAGING_FIELDS: dict[str, tuple[str, Converter]] = {
    "station_id": ("OBJECTID", to_whole_number),
    "latitude": ("latitude", to_coordinate),
    "longitude_raw": ("longitude", to_coordinate),
    "first_operation_date": ("dateFirstOperational", to_day_first_date),
    "station_name": ("NAME", clean),
    "station_operator": ("OPERATOR", clean),
    "station_owner": ("OWNER", clean),
    "station_address": ("ADDRESS", clean),
    "station_is24hours": ("is24Hours", to_boolean),
    "station_carparkcount": ("carParkCount", to_whole_number),
    # Existing consumers read this column under its misspelt name.
    "staion_hascarparkcost": ("hasCarparkCost", to_boolean),
    "station_maxtimelimit": ("maxTimeLimit", clean),
    "station_hastouristattraction": ("hasTouristAttraction", to_boolean),
    "station_haschargingcost": ("hasChargingCost", to_boolean),
    "station_global_id": ("GlobalID", trimmed_upper),
    "connector_count": ("numberOfConnectors", to_whole_number),
    "connector_list_raw": ("connectorsList", clean),
}
_CORE_COLUMNS = (
    "station_id",
    "latitude",
    "longitude_raw",
    "first_operation_date",
    "connector_list_raw",
)
_DESCRIPTIVE_COLUMNS = (
    "station_name",
    "station_operator",
    "station_is24hours",
    "station_haschargingcost",
)
DOCUMENT_KEYS = (*(key for key, _ in _STAGING_FIELDS.values()), "currentType")
TYPED_KEYS = {
    key: convert
    for key, convert in _STAGING_FIELDS.values()
    if convert not in (clean, trimmed_upper)
}

LongitudePatch = tuple[int, Decimal, Decimal]
# (station id, published longitude, corrected longitude). The published value is missing its leading digit.
KNOWN_LONGITUDE_ERRORS: tuple[LongitudePatch, ...] = (
    (160478, Decimal("76.088402"), Decimal("176.088402")),
)

DIMENSION_COLUMNS = (
    "station_id",
    "station_name",
    "station_operator",
    "first_operational_month",
    "longitude",
    "latitude",
    "tla_name_key",
    "group_count",
    "operative_groups",
    "operative_kw",
    "is_fast",
)


def parse_documents(raw: DataFrame, keys: Sequence[str] = DOCUMENT_KEYS) -> DataFrame:
    """Add ``document``: the fields of ``station_cols`` as strings, or null if it is not a JSON object."""
    return raw.withColumn("document", extract_json_fields(F.col("station_cols"), keys))


def with_station_id(raw: DataFrame) -> DataFrame:
    """Add each document's ``station_id`` without extracting its other fields."""
    return parse_documents(raw, ["OBJECTID"]).select(
        to_whole_number(F.col("document.OBJECTID")).alias("station_id"), *raw.columns
    )


def stage_stations(
    raw: DataFrame,
    keep: Sequence[str | Column] = (),
    details: Collection[str] = tuple(_STAGING_FIELDS),
    patches: Sequence[LongitudePatch] = KNOWN_LONGITUDE_ERRORS,
) -> DataFrame:
    """Extract typed columns, patch known longitude errors, and add the opening month and point coordinates.

    No rows are dropped: failed casts become null. ``keep`` may refer to the parsed ``document``. The id,
    coordinates, date and connector list are always extracted; to save time, limit ``details`` to the other
    columns the job needs. Output from ``parse_documents`` is not parsed again.
    """
    selected_fields = {
        name: spec
        for name, spec in _STAGING_FIELDS.items()
        if name in _CORE_COLUMNS or name in details
    }
    values = {
        name: convert(F.col(f"document.{key}"))
        for name, (key, convert) in selected_fields.items()
    }
    longitude = F.col("longitude_raw")
    for station_id, published_lon, corrected_lon in patches:
        is_known_error = (F.col("station_id") == station_id) & (
            F.col("longitude_raw") == published_lon
        )
        longitude = F.when(
            is_known_error, F.lit(corrected_lon).cast("decimal(10,6)")
        ).otherwise(longitude)
    parsed_df = (
        raw
        if "document" in raw.columns
        else parse_documents(raw, [key for key, _ in selected_fields.values()])
    )
    has_point = is_valid_coordinate(F.col("longitude"), F.col("latitude"))
    return (
        parsed_df.select(*keep, *named(values))
        .withColumns(
            {
                "longitude": longitude,
                "first_operational_month": F.trunc("first_operation_date", "month"),
            }
        )
        .withColumns(
            {
                "point_lon": F.when(has_point, F.col("longitude").cast("double")),
                "point_lat": F.when(has_point, F.col("latitude").cast("double")),
            }
        )
    )


def locate_stations(stations_df: DataFrame, region_index: AreaIndex) -> DataFrame:
    """Add ``covering``, the boundaries that cover each station, and ``tla_name_key``, their minimum key."""
    located_df = region_index.with_covering(stations_df, "point_lon", "point_lat")
    return located_df.withColumn("tla_name_key", F.array_min("covering.tla_name_key"))


def region_or_unmatched() -> Column:
    """Return the station's region key, defaulting to ``UNMATCHED`` so reports retain stations without a region."""
    return F.coalesce("tla_name_key", F.lit(UNMATCHED)).alias("tla_name_key")


def station_regions(located_df: DataFrame) -> DataFrame:
    """Return one row per station and covering boundary, or one row with a null boundary if none covers it."""
    exploded_df = located_df.select(
        "station_id",
        "station_global_id",
        "point_lon",
        "point_lat",
        F.explode_outer("covering").alias("boundary"),
    )
    status = F.when(F.col("boundary.tla_code").isNotNull(), MATCHED).otherwise(
        UNMATCHED
    )
    return exploded_df.select("*", "boundary.*", status.alias("mapping_status")).drop(
        "boundary"
    )


def filter_matched(station_regions_df: DataFrame) -> DataFrame:
    """Keep the station-to-region mappings that matched a region code."""
    return station_regions_df.filter(F.col("mapping_status") == MATCHED)


def deduplicate_documents(raw: DataFrame) -> DataFrame:
    """Deduplicate raw documents by station id, using the same rule as ``deduplicate_stations``."""
    keyed_df = with_station_id(raw).filter(F.col("station_id").isNotNull())
    return (
        keyed_df.groupBy("station_id")
        .agg(F.max("station_cols").alias("station_cols"))
        .drop("station_id")
    )


def with_power_summary(stations_df: DataFrame) -> DataFrame:
    """Add ``group_count``, ``operative_groups``, ``operative_kw`` and ``is_fast`` to each row without a shuffle."""
    powers = F.transform(
        filter_operative_groups(F.col("_groups")),
        lambda fields: ConnectorGroup(fields).power_kw,
    )
    return (
        stations_df.withColumn("_groups", parse_connector_groups("connector_list_raw"))
        .withColumn("_powers", powers)
        .select(
            *stations_df.columns,
            F.size("_groups").cast("long").alias("group_count"),
            F.size("_powers").cast("long").alias("operative_groups"),
            array_sum(F.col("_powers")).alias("operative_kw"),
            F.coalesce(F.array_max("_powers") >= FAST_CHARGER_KW, F.lit(False)).alias(
                "is_fast"
            ),
        )
    )


def enrich_stations(
    raw: DataFrame,
    region_index: AreaIndex | None = None,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Stage documents, summarise their power and, if ``region_index`` is given, look up their regions.

    Returns one row per document. ``longitude`` and ``latitude`` are null unless they form a valid point.
    """
    enriched_df = with_power_summary(
        stage_stations(raw, keep, _DESCRIPTIVE_COLUMNS)
    ).withColumns(
        {
            name: F.when(F.isnotnull("point_lon"), F.col(name))
            for name in ("longitude", "latitude")
        }
    )
    return locate_stations(enriched_df, region_index) if region_index else enriched_df


def deduplicate_stations(enriched_df: DataFrame) -> DataFrame:
    """Keep the row with the greatest ``station_cols`` per non-null station id, regardless of input order."""
    # Spark pushes this window limit below the shuffle and prunes columns that are unused downstream.
    row_number = F.row_number().over(
        Window.partitionBy("station_id").orderBy(F.desc("station_cols"))
    )
    ranked_df = enriched_df.filter(F.isnotnull("station_id")).withColumn(
        "_place", row_number
    )
    return ranked_df.filter("_place = 1").drop("_place", "station_cols")
