"""Connector groups: the entries in a station's connector list, each describing one or more plugs of the same type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.connectors import (
    INOPERATIVE,
    OPERATIVE,
    UNKNOWN,
    ConnectorGroup,
    split_group_fields,
    strip_group_braces,
    split_connector_list,
)
from chargeatlas.functions.text import surrogate_key
from chargeatlas.operators.joins import broadcast_if_small, salted_join
from chargeatlas.operators.lineage import materialise


def unpack_connectors(stations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each staged station's connector list into one typed row per group, numbered from 1."""
    id_cols = ["station_id", "first_operational_month"]
    group = ConnectorGroup(F.col("fields"))
    group_number = (F.col("position") + 1).cast("long")
    return (
        stations.select(
            *id_cols,
            *keep,
            F.posexplode(split_connector_list("connector_list_raw")).alias(
                "position", "piece"
            ),
        )
        .withColumn("connector_raw", strip_group_braces(F.col("piece")))
        .withColumn("fields", split_group_fields(F.col("connector_raw")))
        .select(
            F.concat("station_id", F.lit("-"), group_number).alias(
                "connector_config_id"
            ),
            *id_cols,
            group_number.alias("connector_group_number"),
            "connector_raw",
            group.current_type.alias("current_type"),
            group.power_kw.alias("power_kw"),
            group.connector_type.alias("connector_type"),
            group.status.alias("connector_status"),
            group.plug_count.alias("connector_count"),
            *keep,
        )
    )


def status_flag(status: str) -> Column:
    """Return 1 if the connector group has the given status, otherwise 0."""
    return F.col("connector_status").eqNullSafe(status).cast("long")


def status_flags(connectors: DataFrame) -> DataFrame:
    """Flag each group as operative, inoperative or unknown; all three flags are 0 for any other status."""
    return connectors.select(
        "connector_config_id",
        "first_operational_month",
        status_flag(OPERATIVE).alias("active_connector"),
        status_flag(INOPERATIVE).alias("negative_connector"),
        status_flag(UNKNOWN).alias("unknown_status"),
    )


def connector_dimension(located_stations: DataFrame) -> DataFrame:
    """Join each connector group to every region match of its station id, and add a surrogate key.

    A station with a unique id already has its region matches in its own row. Only documents with duplicate ids
    need a join, which is many-to-many and salted to reduce skew. ``located_stations`` is read several times and
    salting needs a stable ``row_id``, so it is materialised with that column unless it already has one.
    """
    input_cols = [
        "station_id",
        "station_global_id",
        "first_operational_month",
        "connector_list_raw",
    ]
    stations = located_stations.withColumn("regions", F.col("covering.tla_name_key"))
    if "row_id" not in located_stations.columns:
        stations = materialise(
            stations.select(
                *input_cols, "regions", F.monotonically_increasing_id().alias("row_id")
            )
        )
    match_count = F.sum(F.greatest(F.size("regions"), F.lit(1))).alias("count")
    counts_by_id = stations.groupBy("station_id").agg(
        match_count, F.count("*").alias("documents")
    )
    duplicate_ids = broadcast_if_small(
        counts_by_id.filter("documents > 1").drop("documents")
    )
    region = F.explode_outer("regions").alias("tla_name_key")

    # Follow join semantics: a null station id matches nothing, not even its own row.
    match_cols = {
        name: F.when(F.isnotnull("station_id"), F.col(name))
        for name in ("station_global_id", "regions")
    }
    unique_stations = stations.join(
        duplicate_ids, "station_id", "left_anti"
    ).withColumns(match_cols)
    unique_groups = (
        unpack_connectors(unique_stations, keep=list(match_cols))
        .select("*", region)
        .drop("regions")
    )

    duplicate_stations = stations.join(duplicate_ids, "station_id", "left_semi")
    matches = duplicate_stations.select("station_id", "station_global_id", region)
    groups = unpack_connectors(duplicate_stations, ["row_id"])
    joined_groups = salted_join(
        groups,
        matches,
        "station_id",
        "inner",
        spread_by="row_id",
        repeated_keys=duplicate_ids,
    )
    all_groups = unique_groups.unionByName(joined_groups.drop("row_id"))
    return all_groups.select(
        surrogate_key("connector_config_id").alias("connector_key"), "*"
    )
