"""Parse well-known text (WKT) polygons into arrays of rings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeatlas.functions.parsing import NUMBER_PATTERN
from chargeatlas.functions.sphere import signed_triangle_area


def _build_list_pattern(item: str) -> str:
    # Possessive quantifiers are matched iteratively, so long rings cannot overflow the regex engine's stack.
    return rf"\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\)"


_POLYGON_PATTERN = _build_list_pattern(
    _build_list_pattern(rf"{NUMBER_PATTERN}\s++{NUMBER_PATTERN}")
)
_VALID_WKT_PATTERN = rf"(?i)\A\s*+(?:POLYGON\s*+{_POLYGON_PATTERN}|MULTIPOLYGON\s*+{_build_list_pattern(_POLYGON_PATTERN)})\s*+\z"
_POLYGON_END_PATTERN = r"\)\s*+\)"
_RING_PATTERN = r"\(\s*+([^()]++)"
_VERTEX_PATTERN = r"([^\s,]++)\s++([^\s,]++)"


def _parse_polygon_rings(polygon: Column, polygon_index: Column) -> Column:
    def parse_ring(ring_text: Column, ring_index: Column) -> Column:
        return F.struct(
            (polygon_index + 1).cast("long").alias("polygon_number"),
            (ring_index + 1).cast("long").alias("ring_number"),
            F.regexp_extract_all(ring_text, F.lit(_VERTEX_PATTERN), 1)
            .cast("array<double>")
            .alias("lons"),
            F.regexp_extract_all(ring_text, F.lit(_VERTEX_PATTERN), 2)
            .cast("array<double>")
            .alias("lats"),
        )

    return F.transform(
        F.regexp_extract_all(polygon, F.lit(_RING_PATTERN), 1), parse_ring
    )


def _is_valid_ring(ring: Column) -> Column:
    is_valid = F.size(ring["lons"]) >= 4
    for coords, limit in ((ring["lons"], 180), (ring["lats"], 90)):
        is_valid &= F.try_element_at(coords, F.lit(1)) == F.try_element_at(
            coords, F.lit(-1)
        )
        is_valid &= (F.array_min(coords) >= -limit) & (F.array_max(coords) <= limit)
    return is_valid


def parse_rings(wkt: Column) -> Column:
    """Parse a POLYGON or MULTIPOLYGON into an array of ``(polygon_number, ring_number, lons, lats)``.

    Ring 1 of a polygon is its exterior ring and the others are holes. Returns null unless the WKT is
    well formed and every ring is closed, has at least four vertices and has coordinates in the valid range.
    """
    polygons = F.split(F.when(wkt.rlike(_VALID_WKT_PATTERN), wkt), _POLYGON_END_PATTERN)
    rings = F.flatten(F.transform(polygons, _parse_polygon_rings))
    return F.get(
        F.filter(
            F.array(rings), lambda parsed_rings: F.forall(parsed_rings, _is_valid_ring)
        ),
        0,
    )


def ring_edges(lons: Column, lats: Column) -> Column:
    """Return the consecutive vertex pairs of a ring as an array of ``(lon1, lat1, lon2, lat2)``."""
    edge_count = F.size(lons) - 1
    return F.arrays_zip(
        F.slice(lons, 1, edge_count).alias("lon1"),
        F.slice(lats, 1, edge_count).alias("lat1"),
        F.slice(lons, 2, edge_count).alias("lon2"),
        F.slice(lats, 2, edge_count).alias("lat2"),
    )


def area_excluding_north_pole(edges: Column) -> Column:
    """Return the area, in steradians, of the side of a ring that does not contain the north pole."""
    return F.abs(
        F.aggregate(
            edges,
            F.lit(0.0),
            lambda acc, edge: acc
            + signed_triangle_area(
                edge["lon1"], edge["lat1"], edge["lon2"], edge["lat2"]
            ),
        )
    )
