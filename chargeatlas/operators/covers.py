"""Point-in-polygon join for areas whose edges are great-circle arcs.

Areas are split into narrow north-south strips. A ray cast from a point towards the north pole stays inside
the point's strip, so only the few edges in that strip need testing. Each point is equi-joined to one index
row, so there is no fan-out, and points are not shuffled while the index is small enough to broadcast.
For a larger index, only cells that contain points are joined, and skewed cells are split across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.sphere import (
    EARTH_RADIUS_KM,
    MILLIMETRE_KM,
    Vector,
    arc_normal,
    distance_to_arc_km,
)
from chargeatlas.functions.wkt import area_excluding_north_pole, parse_rings, ring_edges
from chargeatlas.operators.frames import evaluate_once, union_all
from chargeatlas.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialise_with_size_check,
)
from chargeatlas.operators.lineage import run_concurrently, materialise

STRIPS_PER_DEGREE = 32
BAND_DEGREES = 4
_STRIP_COUNT = 360 * STRIPS_PER_DEGREE
# Pad each edge's extent slightly to catch points that touch it from the side.
_MARGIN_DEGREES = 1e-4
_RING = ("area", "polygon_number", "ring_number", "holds_north")


@dataclass(frozen=True, eq=False)
class AreaIndex:
    """A reusable spatial index for batch or streaming lookups, with one row per strip and latitude band."""

    cells: DataFrame
    is_small: bool
    covering_labels: Column

    @classmethod
    def build(
        cls,
        areas_df: DataFrame,
        wkt_col: str,
        label_cols: Sequence[str],
        num_tasks: int | None = None,
    ) -> AreaIndex:
        """Index the valid polygons in ``wkt_col``. Lookups return the ``label_cols`` of each matching area."""
        # Geometry is small but CPU-intensive, so the partition count defaults to the core count, regardless of size.
        num_tasks = num_tasks or areas_df.sparkSession.sparkContext.defaultParallelism
        rings_df = (
            areas_df.repartition(num_tasks, wkt_col)
            .groupBy(wkt_col, F.struct(*label_cols).alias("label"))
            .agg(F.count("*").cast("int").alias("copies"))
            .select(
                F.struct(F.xxhash64(wkt_col), "label", "copies").alias("area"),
                F.inline(parse_rings(F.col(wkt_col))),
            )
        )
        cells_df = _build_cells(_edges_by_strip(rings_df, num_tasks))
        (materialised_df, is_small, _), covering_labels = run_concurrently(
            areas_df.sparkSession,
            lambda: materialise_with_size_check(cells_df),
            _covering_labels,
        )
        return cls(materialised_df, is_small, covering_labels)

    def with_covering(
        self,
        points_df: DataFrame,
        lon_col: str,
        lat_col: str,
        output_col: str = "covering",
    ) -> DataFrame:
        """Add an array with the labels of the areas that cover each row's point, including duplicate areas.

        An area covers the smaller side of each exterior ring, excluding its holes, plus everything within a
        millimetre of a ring. The array is empty for a row without a point.
        """
        longitude = F.col(lon_col)
        latitude = F.col(lat_col)
        strip = F.floor(_degrees_to_strips(longitude))
        probes_df = points_df.select(
            "*",
            _cell(_wrap_strip(strip), _latitude_band(latitude)).alias("_cell"),
            longitude.alias("_lon"),
            latitude.alias("_lat"),
            (_degrees_to_strips(longitude) - strip).alias("_offset"),
            *Vector.from_degrees(longitude, latitude).aliased("_point_"),
        )
        return self._with_rings(probes_df).select(
            *points_df.columns, evaluate_once(self.covering_labels).alias(output_col)
        )

    def _with_rings(self, probes_df: DataFrame) -> DataFrame:
        """Join each point to the rings in its cell.

        A stream cannot be counted in advance, so its skewed cells are not split; the micro-batch size bounds them.
        """
        if self.is_small or probes_df.isStreaming:
            return probes_df.join(
                self.cells.hint("broadcast" if self.is_small else "merge"),
                "_cell",
                "left",
            )
        probes_df = materialise(probes_df)
        counts_df = broadcast_if_small(
            probes_df.groupBy("_cell").agg(F.count("*").alias("_probes"))
        )
        # An outer join could not broadcast the counts, and would shuffle the whole index.
        unmatched_cells_df = counts_df.exceptAll(
            self.cells.select("_cell").join(counts_df, "_cell")
        )
        probed_cells_df = union_all(
            [self.cells.join(counts_df, "_cell"), unmatched_cells_df]
        )
        return lookup_join(probes_df, probed_cells_df, "_cell", "left", uses="_probes")


def _degrees_to_strips(degrees: Column) -> Column:
    return degrees * STRIPS_PER_DEGREE


def _wrap_strip(strip: Column) -> Column:
    return F.pmod(strip, F.lit(_STRIP_COUNT))


def _latitude_band(lat: Column) -> Column:
    return F.floor(lat / BAND_DEGREES)


def _cell(strip: Column, band: Column) -> Column:
    return band * _STRIP_COUNT + strip


def _spans_meridian(edge: Column, lon: Column) -> Column:
    """Check whether the edge crosses the meridian. Only the west end is inclusive, so shared vertices count once."""
    west, east = edge.west, edge.east
    return ((west <= lon) != (east <= lon)) != (west > east)


def _edges_by_strip(rings_df: DataFrame, num_tasks: int) -> DataFrame:
    """Return one row per edge and strip it intersects, partitioned by strip. Only the endpoints are shuffled.

    The ``edge`` struct is oriented west to east. It holds the endpoints, the unit normal ``x``, ``y``, ``z``,
    and the edge's offset range within the strip, where 0 is the western side and 1 the eastern.
    """
    west_to_east_sql = """
        if((lon2 >= lon1) != (abs(lon2 - lon1) > 180),
           struct(lon1 AS west, lat1 AS west_lat, lon2 AS east, lat2 AS east_lat),
           struct(lon2 AS west, lat2 AS west_lat, lon1 AS east, lat1 AS east_lat))"""
    west = F.col("west")
    width = F.expr("180 - abs(180 - abs(east - west))")
    strip = F.col("strip")
    start = _degrees_to_strips(west - _MARGIN_DEGREES)
    end = _degrees_to_strips(west + width + _MARGIN_DEGREES)
    normal = arc_normal(
        Vector.from_degrees("west", "west_lat"), Vector.from_degrees("east", "east_lat")
    )
    edge = F.struct(
        (start - strip).alias("from_offset"),
        (end - strip).alias("to_offset"),
        *("west", "west_lat", "east", "east_lat"),
        *Vector.named().direction().aliased(),
    )
    is_wide = F.expr("array_max(lons) - array_min(lons) >= 180")
    # A ring enclosing both poles also covers strips it never intersects, so index its first edge in every strip.
    last_strip = F.when(
        F.expr("holds_north AND position = 0"), F.floor(start) + _STRIP_COUNT - 1
    ).otherwise(end)
    # An arc bulges towards a pole by less than half of its longitude span.
    lat_margin = width / 2 + _MARGIN_DEGREES
    return (
        rings_df.withColumn("edges", ring_edges(F.col("lons"), F.col("lats")))
        .withColumn(
            "holds_north",
            is_wide & (area_excluding_north_pole(F.col("edges")) > 2 * math.pi),
        )
        .select(*_RING, F.posexplode_outer("edges").alias("position", "written"))
        .select(*_RING, "position", "written.*")
        .selectExpr("*", f"inline(array({west_to_east_sql}))")
        .withColumn("strip", F.explode(F.sequence(F.floor(start), F.floor(last_strip))))
        .withColumn("_strip", _wrap_strip(strip))
        .repartition(num_tasks, "_strip")
        .select("*", *normal.aliased())
        .select(
            "_strip",
            *_RING,
            (F.least("west_lat", "east_lat") - lat_margin).alias("south"),
            (F.greatest("west_lat", "east_lat") + lat_margin).alias("north"),
            edge.alias("edge"),
        )
    )


def _build_cells(edges_df: DataFrame) -> DataFrame:
    """Group edges into rings, then rings into the cells they may cover. Both steps reuse the strip partitioning."""
    meridian = (
        F.pmod((F.col("_strip") + 0.5) / STRIPS_PER_DEGREE + 180, F.lit(360)) - 180
    )
    contains_north_pole = F.col("holds_north")
    contains_south_pole = (
        F.count_if(_spans_meridian(F.col("edge"), meridian)) % 2 == 1
    ) != contains_north_pole
    return (
        edges_df.groupBy("_strip", *_RING)
        .agg(
            F.when(contains_south_pole, -90.0).otherwise(F.min("south")).alias("south"),
            F.when(contains_north_pole, 90.0).otherwise(F.max("north")).alias("north"),
            F.collect_list("edge").alias("edges"),
        )
        .withColumn(
            "_band",
            F.explode(
                F.sequence(
                    _latitude_band(F.col("south")), _latitude_band(F.col("north"))
                )
            ),
        )
        .groupBy("_strip", "_band")
        # Sort south to north so that neighbouring rings are stored together and their shared edges compress well.
        .agg(
            F.sort_array(
                F.collect_list(F.struct("south", "north", *_RING, "edges"))
            ).alias("_rings")
        )
        .select(_cell(F.col("_strip"), F.col("_band")).alias("_cell"), "_rings")
    )


def _covering_labels() -> Column:
    """Return the labels of the areas that cover a point, using the ``_rings`` of its cell."""
    lat = F.col("_lat")
    candidate_rings = F.filter(
        "_rings", lambda ring: (lat >= ring.south) & (lat <= ring.north)
    )

    def get_labels(ring_results: Column) -> Column:
        def is_in_hole(polygon: Column) -> Column:
            return F.exists(
                ring_results,
                lambda other: other.is_hole
                & other.encloses
                & (other.polygon == polygon),
            )

        covering_rings = F.filter(
            ring_results,
            lambda ring: ring.is_touched | (ring.encloses & ~is_in_hole(ring.polygon)),
        )
        areas = F.array_distinct(covering_rings.polygon.area)
        return F.flatten(
            F.transform(areas, lambda area: F.array_repeat(area.label, area.copies))
        )

    return F.coalesce(
        _let(F.transform(candidate_rings, _test_point_in_ring), get_labels), F.array()
    )


def _test_point_in_ring(ring: Column) -> Column:
    """Check whether a ring encloses or touches the point, testing only the edges near the point's meridian."""
    lon = F.col("_lon")
    offset = F.col("_offset")
    point = Vector.named("_point_")

    def crosses_northward_ray(edge: Column) -> Column:
        return (point.dot(Vector.of(edge)) < 0) & _spans_meridian(edge, lon)

    def touches_point(edge: Column) -> Column:
        normal = Vector.of(edge)
        start = Vector.from_degrees(edge.west, edge.west_lat)
        end = Vector.from_degrees(edge.east, edge.east_lat)
        is_on_great_circle = F.abs(point.dot(normal)) <= MILLIMETRE_KM / EARTH_RADIUS_KM
        return is_on_great_circle & (
            distance_to_arc_km(point, start, end, normal) <= MILLIMETRE_KM
        )

    def build_ring_result(edges: Column) -> Column:
        return F.struct(
            F.struct(
                ring.area.alias("area"), ring.polygon_number.alias("number")
            ).alias("polygon"),
            (ring.ring_number > 1).alias("is_hole"),
            (
                (F.size(F.filter(edges, crosses_northward_ray)) % 2 == 1)
                != ring.holds_north
            ).alias("encloses"),
            F.exists(edges, touches_point).alias("is_touched"),
        )

    candidate_edges = F.filter(
        ring.edges,
        lambda edge: (edge.from_offset <= offset) & (offset <= edge.to_offset),
    )
    return _let(candidate_edges, build_ring_result)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
