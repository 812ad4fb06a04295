"""Geometry on a spherical Earth. Points are unit vectors, so neither longitude 180 nor a pole is a seam."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
MILLIMETRE_KM = 1e-6
AXES = ("x", "y", "z")


class Vector(NamedTuple):
    """Three columns that form a vector in space."""

    x: Column
    y: Column
    z: Column

    @classmethod
    def from_degrees(cls, lon: Column | str, lat: Column | str) -> Vector:
        lon, lat = F.radians(lon), F.radians(lat)
        return cls(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))

    @classmethod
    def canonical(cls, lon: str, lat: str) -> Vector:
        """Like ``from_degrees``, but all spellings of one point, at longitude 180 or a pole, give equal numbers."""
        return cls.from_degrees(
            F.expr(
                f"CASE WHEN abs({lat}) = 90 THEN 0 WHEN {lon} = -180 THEN 180 ELSE {lon} END"
            ),
            lat,
        )

    @classmethod
    def named(cls, prefix: str = "") -> Vector:
        """Read the columns that ``aliased`` wrote. A prefix such as ``"target."`` reads a struct's fields."""
        return cls(*(F.col(prefix + axis) for axis in AXES))

    @classmethod
    def of(cls, struct: Column) -> Vector:
        return cls(*(struct[axis] for axis in AXES))

    def aliased(self, prefix: str = "") -> list[Column]:
        return [component.alias(prefix + axis) for axis, component in zip(AXES, self)]

    def minus(self, other: Vector) -> Vector:
        return Vector(self.x - other.x, self.y - other.y, self.z - other.z)

    def plus(self, other: Vector) -> Vector:
        return Vector(self.x + other.x, self.y + other.y, self.z + other.z)

    def times(self, factor: Column | float) -> Vector:
        return Vector(self.x * factor, self.y * factor, self.z * factor)

    def dot(self, other: Vector) -> Column:
        return self.x * other.x + self.y * other.y + self.z * other.z

    def cross(self, other: Vector) -> Vector:
        return Vector(
            self.y * other.z - self.z * other.y,
            self.z * other.x - self.x * other.z,
            self.x * other.y - self.y * other.x,
        )

    def squared_length(self) -> Column:
        return self.dot(self)

    def length(self) -> Column:
        return F.sqrt(self.squared_length())

    def direction(self) -> Vector:
        """The vector scaled to length one; nulls for the zero vector."""
        length = self.length()
        return Vector(*(F.try_divide(component, length) for component in self))

    def longitude(self) -> Column:
        return F.degrees(F.atan2(self.y, self.x))

    def latitude(self) -> Column:
        return F.degrees(F.atan2(self.z, F.hypot(self.x, self.y)))


def is_valid_coordinate(lon: Column, lat: Column) -> Column:
    return lon.between(-180, 180) & lat.between(-90, 90)


def km_to_chord(km: float) -> float:
    """The straight-line distance on the unit sphere between points that are ``km`` apart on the Earth."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_km(chord: Column) -> Column:
    """The distance on the Earth between points that are ``chord`` apart in a straight line on the unit sphere."""
    return F.asin(F.when(chord > 2, 1.0).otherwise(chord / 2)) * (2 * EARTH_RADIUS_KM)


def distance_km(a: Vector, b: Vector) -> Column:
    """The great-circle distance, accurate from equal points to opposite ones."""
    return F.atan2(a.minus(b).length(), a.plus(b).length()) * (2 * EARTH_RADIUS_KM)


def arc_normal(start: Vector, end: Vector) -> Vector:
    """A vector that points to the left of an arc. Going through the difference keeps short arcs accurate."""
    return start.cross(end.minus(start))


def distance_to_arc_km(
    point: Vector, start: Vector, end: Vector, unit_normal: Vector
) -> Column:
    """The distance to the nearest point of a great-circle arc, which may lie between its ends."""
    is_alongside = (point.minus(start).dot(unit_normal.cross(start)) >= 0) & (
        point.minus(end).dot(unit_normal.cross(end)) <= 0
    )
    across_km = (
        F.asin(F.least(F.abs(point.dot(unit_normal)), F.lit(1.0))) * EARTH_RADIUS_KM
    )
    to_ends = F.least(point.minus(start).length(), point.minus(end).length())
    return F.when(is_alongside, across_km).otherwise(chord_to_km(to_ends))


def signed_triangle_area(
    lon1: Column, lat1: Column, lon2: Column, lat2: Column
) -> Column:
    """The signed area, in steradians, of the triangle between an arc and the south pole.

    Summed around a ring it gives the area of the side that does not hold the north pole, positive
    where that side lies to the right.
    """
    tangents = F.tan(F.radians(lat1 + 90) / 2) * F.tan(F.radians(lat2 + 90) / 2)
    turn = F.radians(lon2 - lon1)
    return F.atan2(tangents * F.sin(turn), tangents * F.cos(turn) + 1) * 2
