"""Repairs for known data quality issues in the sources. Each keeps the original value alongside the corrected one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.parsing import to_coordinate, to_decimal, to_whole_number
from chargeatlas.functions.sphere import is_valid_coordinate
from chargeatlas.functions.text import canonical, clean
from chargeatlas.models.vehicles import ev_type
from chargeatlas.operators.covers import AreaIndex
from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.operators.lineage import materialise
from chargeatlas.operators.spelling import edit_distance, probe_keys, segment_keys


def apply_corrections(stations: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest matching correction to each station coordinate. Corrections are not chained."""
    latest_corrections = broadcast_if_small(
        corrections.select(
            "correction_id",
            "field_name",
            to_whole_number(F.col("objectid")).alias("corrected_id"),
            to_coordinate(F.col("old_value")).alias("old_value"),
            to_coordinate(F.col("new_value")).alias("new_value"),
        )
        .dropna()
        .groupBy("corrected_id", "field_name", "old_value")
        .agg(
            F.max("correction_id").alias("correction_id"),
            F.max_by("new_value", "correction_id").alias("new_value"),
        )
    )
    corrected_df = stations.select(
        "station_id",
        F.col("latitude").alias("latitude_raw"),
        "longitude_raw",
        "latitude",
        "longitude",
    )
    for field in ("latitude", "longitude"):
        join_condition = (F.col("station_id") == F.col("corrected_id")) & (
            F.col(f"{field}_raw") == F.col("old_value")
        )
        corrected_df = (
            corrected_df.join(
                latest_corrections.filter(F.col("field_name") == field),
                join_condition,
                "left",
            )
            .withColumns(
                {
                    field: F.coalesce("new_value", field),
                    f"{field}_correction_id": F.col("correction_id"),
                }
            )
            .drop(*latest_corrections.columns)
        )
    return corrected_df


def recover_connector_groups(stations: DataFrame) -> DataFrame:
    """Parse connector groups by braces and labels instead of by position, preserving exact power ratings."""

    def extract(pattern: str) -> Column:
        return F.regexp_extract("text", f"(?is){pattern}", 1)

    groups = F.regexp_extract_all("connector_list_raw", F.lit(r"\{([^{}]*)\}"), 1)
    return stations.select(
        "station_id", F.posexplode(groups).alias("position", "text")
    ).select(
        "station_id",
        (F.col("position") + 1).cast("long").alias("connector_group_number"),
        canonical(F.substring_index("text", ",", 1)).alias("current_type"),
        to_decimal(
            F.translate(extract(r"([0-9]+(?:[.,][0-9]+)?) *kw"), ",", "."), 10, 2
        ).alias("power_kw"),
        clean(F.btrim(extract(r"kw,(.*?)status:"), F.lit(" ,"))).alias(
            "connector_type"
        ),
        canonical(extract(r"status:([^,]*)")).alias("connector_status"),
        to_whole_number(extract(r"count: *([0-9]+)")).alias("connector_count"),
    )


def with_closest_region(
    districts: DataFrame, regions: DataFrame, max_edits: int
) -> DataFrame:
    """Fuzzy-match each distinct ``district_name`` to the closest region key within ``max_edits``.

    Adds ``suggested_key`` and ``edit_distance``. Ties go to the lexicographically smallest key.
    """
    segments = broadcast_if_small(
        regions.withColumn(
            "segment", F.explode(segment_keys(F.col("tla_name"), max_edits))
        )
    )
    suggestion = F.struct("edit_distance", F.col("tla_name").alias("suggested_key"))
    return (
        districts.withColumn(
            "segment", F.explode(probe_keys(F.col("district_name"), max_edits))
        )
        .join(segments, "segment", "left")
        .withColumn(
            "edit_distance", edit_distance("district_name", "tla_name", max_edits)
        )
        .groupBy(*districts.columns)
        .agg(F.min(F.when(F.isnotnull("edit_distance"), suggestion)).alias("best"))
        .select(*districts.columns, "best.suggested_key", "best.edit_distance")
    )


def suggest_regions(
    vehicles: DataFrame, regions: DataFrame, max_edits: int
) -> DataFrame:
    """Return district names with no exact region key match, along with their vehicle counts and the closest key."""
    district_counts = (
        vehicles.filter(F.isnotnull("district_name"))
        .groupBy("district_name")
        .agg(F.count("*").alias("vehicle_rows"), F.count(ev_type()).alias("ev_rows"))
    )
    return with_closest_region(district_counts, regions, max_edits).filter(
        ~F.col("edit_distance").eqNullSafe(0)
    )


def correct_registration_regions(
    registrations: DataFrame, regions: DataFrame, max_edits: int
) -> DataFrame:
    """Reassign the monthly counts of misspelt districts to the closest official region within ``max_edits``."""
    districts = (
        registrations.select(F.col("tla_name").alias("district_name"))
        .dropna()
        .distinct()
    )
    suggestions = broadcast_if_small(with_closest_region(districts, regions, max_edits))
    return (
        registrations.join(suggestions, F.expr("tla_name = district_name"), "left")
        .groupBy(
            F.coalesce("suggested_key", "tla_name").alias("tla_name"), "month_date"
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("vehicle_count", "bev_count", "phev_count")
            )
        )
    )


def propose_coordinates(located_df: DataFrame, region_index: AreaIndex) -> DataFrame:
    """For each station outside all boundaries, propose the first common typo fix that moves it inside one."""
    lat, lon = F.col("latitude"), F.col("longitude")
    repair_rules = {
        "SWAP": (lon, lat),
        "FLIP_LATITUDE": (-lat, lon),
        "ADD_100": (lat, lon + 100),
        "SUBTRACT_360": (lat, lon - 360),
    }
    candidate_structs = [
        F.struct(
            F.lit(priority).alias("order"),
            F.lit(name).alias("repair"),
            new_lat.try_cast("decimal(10,6)").alias("new_latitude"),
            new_lon.try_cast("decimal(10,6)").alias("new_longitude"),
        )
        for priority, (name, (new_lat, new_lon)) in enumerate(repair_rules.items())
    ]
    coords = ["latitude", "longitude"]
    unmatched_df = materialise(
        located_df.filter(F.size("covering") == 0)
        .select("station_id", *coords)
        .dropna(subset=coords)
    )
    candidates = (
        unmatched_df.select(*coords)
        .distinct()
        .select(*coords, F.inline(F.array(*candidate_structs)))
        .withColumns(
            {
                "lon": F.col("new_longitude").cast("double"),
                "lat": F.col("new_latitude").cast("double"),
            }
        )
        .filter(is_valid_coordinate(F.col("lon"), F.col("lat")))
    )
    region_key = F.array_min("covering.tla_name_key").alias("tla_name_key")
    fixes = broadcast_if_small(
        region_index.with_covering(candidates, "lon", "lat")
        .filter(F.size("covering") > 0)
        .groupBy(*coords)
        .agg(
            F.min_by(
                F.struct("repair", "new_latitude", "new_longitude", region_key), "order"
            ).alias("fix")
        )
    )
    return (
        unmatched_df.join(fixes, coords, "left")
        .select("station_id", *coords, "fix.*")
        .fillna({"repair": "NONE"})
    )
