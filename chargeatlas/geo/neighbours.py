"""Duplicate detection and clustering of nearby stations. ``stations`` always has one enriched row per station id."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.sphere import AXES, km_to_chord, chord_to_km
from chargeatlas.geo.sites import SITE_KEYS, with_unit_vector
from chargeatlas.operators.components import with_component
from chargeatlas.operators.frames import union_all
from chargeatlas.operators.grid import (
    bounding_ball,
    cell_of,
    chord_between,
    with_cells_near,
)
from chargeatlas.operators.joins import broadcast_if_small, salted_join
from chargeatlas.operators.lineage import materialise
from chargeatlas.operators.proximity import filter_within_distance
from chargeatlas.operators.spelling import edit_distance, split_skewed_keys


def find_duplicate_pairs(
    stations: DataFrame, max_metres: float = 50, max_edits: int = 2, crowd: int = 64
) -> DataFrame:
    """Find pairs of stations within ``max_metres`` whose names differ by at most ``max_edits`` edits.

    Candidates are blocked by grid cell. Cells with more than ``crowd`` names are also blocked by name
    segments, which every true match shares. This avoids an all-pairs comparison at dense locations.
    """
    max_chord = km_to_chord(max_metres / 1000)
    cell_size = 4 * max_chord
    points = materialise(
        with_unit_vector(
            stations.dropna(subset=[*SITE_KEYS, "station_name"])
        ).selectExpr(
            "station_id",
            "upper(station_name) AS name",
            "upper(station_operator) AS operator",
            *AXES,
        )
    )

    def to_join_input(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "key", F.col("name").alias("rest"), F.struct(*points.columns).alias(alias)
        )

    nearby = with_cells_near(points, max_chord, cell_size, "key")
    indexed = points.withColumn("key", cell_of(cell_size))
    left, right = split_skewed_keys(
        to_join_input(nearby, "a"), to_join_input(indexed, "b"), max_edits, crowd
    )
    chord = chord_between("a.", "b.")
    return (
        salted_join(left, right, "key", "inner", spread_by="a.station_id")
        .filter(F.expr("a.station_id < b.station_id") & (chord <= max_chord))
        .select(
            F.col("a.station_id").alias("station_id_a"),
            F.col("b.station_id").alias("station_id_b"),
            (chord_to_km(chord) * 1000).alias("distance_m"),
            edit_distance("a.name", "b.name", max_edits).alias("name_distance"),
            F.expr("coalesce(a.operator = b.operator, false) AS same_operator"),
        )
        .filter(F.isnotnull("name_distance"))
        .distinct()
    )


def cluster_sites(stations: DataFrame, link_metres: float = 500) -> DataFrame:
    """Group stations by single-linkage clustering with a maximum link distance of ``link_metres``.

    Grid cells are small enough that all stations in a cell are linked. Connected components are computed
    over cells, so the graph size is bounded by the area and a dense group of stations is a single node.
    """
    max_chord = km_to_chord(link_metres / 1000)
    cell_size = max_chord / math.sqrt(3)
    located = with_unit_vector(stations.dropna(subset=SITE_KEYS))
    members = materialise(
        located.select(
            "station_id", "operative_kw", *AXES, cell_of(cell_size).alias("cell")
        )
    )
    cells = materialise(
        members.groupBy("cell").agg(
            *bounding_ball(),
            F.min("station_id").alias("first_id"),
            F.try_sum("operative_kw").alias("operative_kw"),
        )
    )
    labelled = materialise(
        with_component(
            cells, "cell", _find_linked_cells(members, cells, link_metres / 1000)
        )
    )
    clusters = labelled.groupBy("component").agg(
        F.min("first_id").alias("cluster_id"),
        F.sum("size").alias("cluster_size"),
        F.try_sum("operative_kw").alias("cluster_operative_kw"),
    )
    cell_lookup = (
        labelled.select("cell", "component")
        .join(broadcast_if_small(clusters), "component")
        .drop("component")
    )
    return (
        members.select("station_id", "cell")
        .join(broadcast_if_small(cell_lookup), "cell")
        .drop("cell")
    )


def _find_linked_cells(
    members: DataFrame, cells: DataFrame, link_km: float
) -> DataFrame:
    """Find the cell pairs ``(a, b)`` connected by two stations within ``link_km`` of each other.

    Bounding balls resolve most pairs; the rest need an exact distance check.
    """
    max_chord = km_to_chord(link_km)
    ball = F.struct("cell", *AXES, "radius")
    # A cell's diameter is at most max_chord, so the centres of linked cells are at most 2 * max_chord apart.
    nearby = with_cells_near(cells, 2 * max_chord, 4 * max_chord, "block").select(
        "block", ball.alias("one")
    )
    indexed = cells.select(cell_of(4 * max_chord).alias("block"), ball.alias("other"))
    chord = chord_between("one.", "other.")
    radius_sum = F.expr("one.radius + other.radius")
    pairs = materialise(
        nearby.join(indexed, "block")
        .filter(F.expr("one.cell < other.cell") & (chord - radius_sum <= max_chord))
        .select(
            F.col("one.cell").alias("a"),
            F.col("other.cell").alias("b"),
            (chord + radius_sum <= max_chord).alias("is_certain"),
        )
    )
    unresolved = pairs.filter("NOT is_certain").select(
        "a", "b", F.explode(F.array("a", "b")).alias("cell")
    )
    candidates = materialise(
        members.select("cell", *AXES)
        .distinct()
        .join(broadcast_if_small(unresolved), "cell")
    )
    points, targets = (
        candidates.filter(f"cell = {side}").drop("cell") for side in "ab"
    )
    confirmed = filter_within_distance(points, targets, link_km, groups=["a", "b"])
    return union_all([pairs.filter("is_certain"), confirmed]).select("a", "b")
