"""Detect topology errors in each edition of the boundaries.

* ``INVALID_SHAPE``: the geometry is invalid, so no stations are assigned to the region.
* ``SELF_CROSSING``: two edges of the same boundary cross; one row per intersection.
* ``OVERLAP``: two boundary rows cover the same area, where stations are double-counted; one row per pair.
* ``GAP``: an uncovered area enclosed by regions, where stations are unassigned; one row per gap.
* ``HOLE``: an intentional gap formed by one boundary's interior ring, such as a lake.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.functions.sphere import EARTH_RADIUS_KM, Vector
from chargeatlas.geo import borders
from chargeatlas.operators.components import with_component
from chargeatlas.operators.frames import union_all


def audit_topology(editions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the findings for each edition of staged boundaries, with their regions, size and a sample location."""
    shape_id = F.xxhash64("tla_code", "tla_name_key", "boundary_year", "boundary_wkt")
    shapes = union_all(
        df.withColumn("edition", F.lit(name)) for name, df in editions.items()
    ).withColumn(
        "shape",
        F.struct(
            F.coalesce("tla_name_key", "tla_name", "tla_code").alias("region"),
            shape_id.alias("id"),
        ),
    )
    edges, intersections, network = borders.Network.of(shapes)
    invalid = shapes.filter("NOT is_valid_tla_geography").selectExpr(
        "edition", "'INVALID_SHAPE' AS finding", "array(shape) AS shapes"
    )
    location = Vector.named("place.")
    return union_all(
        [
            _find_overlaps(network),
            _find_gaps(network),
            _find_self_intersections(edges, intersections),
            invalid,
        ]
    ).select(
        "edition",
        "finding",
        F.array_join(F.sort_array("shapes.region"), ", ").alias("regions"),
        (F.col("area") * EARTH_RADIUS_KM**2).alias("area_km2"),
        "outline_km",
        location.longitude().alias("longitude"),
        location.latitude().alias("latitude"),
    )


def _find_self_intersections(edges: DataFrame, intersections: DataFrame) -> DataFrame:
    crossings = intersections.filter("crosses")
    for side in "ab":
        edge_shapes = edges.selectExpr(
            f"(edition, ring, edge_number) AS edge_{side}", f"shapes AS shapes_{side}"
        )
        crossings = crossings.join(
            edge_shapes,
            F.expr(f"edge_{side} = ({side}.edition, {side}.ring, {side}.edge_number)"),
        )
    self_crossings = crossings.selectExpr(
        "a.edition", "point", "explode(array_intersect(shapes_a, shapes_b)) AS shape"
    )
    return self_crossings.selectExpr(
        "edition",
        "'SELF_CROSSING' AS finding",
        "array(shape) AS shapes",
        "point AS place",
    )


def _find_overlaps(network: DataFrame) -> DataFrame:
    """Find overlapping pairs of shapes. An arc bounds an overlap if exactly one of its sides is covered by both."""

    def build_pairs(shapes: Column) -> Column:
        def pair_with_subsequent(shape: Column, index: Column) -> Column:
            return F.transform(
                F.slice(shapes, index + 2, F.size(shapes)),
                lambda other: F.array(shape, other),
            )

        return F.flatten(F.transform(shapes, pair_with_subsequent))

    return (
        borders.outlines(network, build_pairs, "shapes")
        .groupBy("edition", "shapes")
        .agg(
            F.lit("OVERLAP").alias("finding"),
            borders.enclosed_area().alias("area"),
            F.sum("length_km").alias("outline_km"),
            F.max_by("middle", "length_km").alias("place"),
        )
    )


def _find_gaps(network: DataFrame) -> DataFrame:
    """Find gaps and holes by linking arcs with exactly one uncovered side into loops.

    Only loops that enclose an uncovered area are kept, which excludes coastlines.
    """
    boundary_arcs = network.filter("(size(left) = 0) != (size(right) = 0)").selectExpr(
        "*",
        "xxhash64(edition, ring, number) AS arc",
        "if(size(right) = 0, 1, -1) AS sign",
    )
    is_single_hole = (F.min("ring") == F.max("ring")) & (F.min("ring.ring_number") > 1)
    return (
        with_component(boundary_arcs, "arc", _link_successor_arcs(boundary_arcs))
        .groupBy("edition", "component")
        .agg(
            F.when(is_single_hole, "HOLE").otherwise("GAP").alias("finding"),
            F.array_distinct(F.flatten(F.collect_set(F.concat("left", "right")))).alias(
                "shapes"
            ),
            borders.enclosed_area().alias("area"),
            F.sum("length_km").alias("outline_km"),
            F.max_by("middle", "length_km").alias("place"),
        )
        .filter("area > 0")
    )


def _link_successor_arcs(boundary_arcs: DataFrame) -> DataFrame:
    """Pair each arc with its successor: the next arc anticlockwise, keeping the uncovered side on the right."""
    endpoints = boundary_arcs.selectExpr(
        "edition",
        "arc",
        "stack(2, first.start, first.end, sign < 0, last.end, last.start, sign > 0) AS (vertex, towards, arrives)",
    )
    vertex = Vector.named("vertex.")
    heading = Vector.named("towards.").minus(Vector.named("vertex."))
    east = Vector(-vertex.y, vertex.x, F.lit(0.0))
    vertex_window = Window.partitionBy("edition", "vertex").orderBy(
        F.atan2(heading.dot(vertex.cross(east)), heading.dot(east))
    )
    next_arc = F.coalesce(
        F.lead("arc").over(vertex_window), F.first("arc").over(vertex_window)
    )
    return endpoints.select(
        "arrives", F.col("arc").alias("a"), next_arc.alias("b")
    ).filter("arrives")
