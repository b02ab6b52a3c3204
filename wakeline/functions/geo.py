"""Geometry on a spherical Earth. Coordinates and courses are in degrees."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    floor,
    hypot,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
KMH_PER_KNOT = 1.852


class Point(NamedTuple):
    """A position as a pair of longitude and latitude column expressions."""

    longitude: Column
    latitude: Column

    def named(self, prefix: str = "") -> tuple[Column, Column]:
        """Return the coordinates aliased as ``<prefix>longitude`` and ``<prefix>latitude``."""
        return self.longitude.alias(f"{prefix}longitude"), self.latitude.alias(
            f"{prefix}latitude"
        )


def point_from_columns(prefix: str = "") -> Point:
    """Build a point from the ``<prefix>longitude`` and ``<prefix>latitude`` columns."""
    return Point(col(f"{prefix}longitude"), col(f"{prefix}latitude"))


def point_from_struct(struct_col: Column) -> Point:
    """Build a point from a struct's ``longitude`` and ``latitude`` fields."""
    return Point(struct_col["longitude"], struct_col["latitude"])


def is_valid_position(position: Point) -> Column:
    """Return whether both coordinates are in range. NaN counts as out of range."""
    return position.longitude.between(-180, 180) & position.latitude.between(-90, 90)


def wrap_degrees(angle: Column) -> Column:
    """Normalize an angle of magnitude below 540 degrees to [-180, 180). Values already in range are unchanged."""
    return angle + when(angle >= 180, -360.0).when(angle < -180, 360.0).otherwise(0.0)


def angle_between(course_a: Column, course_b: Column) -> Column:
    """Return the absolute difference between two courses, from 0 to 180 degrees."""
    return F.abs(wrap_degrees(course_b - course_a))


def distance_km(a: Point, b: Point) -> Column:
    """Return the haversine great-circle distance, which is exactly 0 for identical positions."""
    lat_term = F.pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    lon_term = F.pow(sin(radians(wrap_degrees(b.longitude - a.longitude)) / 2), 2)
    haversine = (
        lat_term + cos(radians(a.latitude)) * cos(radians(b.latitude)) * lon_term
    )
    distance = 2 * EARTH_RADIUS_KM * asin(least(sqrt(haversine), lit(1.0)))
    return when(
        (a.longitude + a.latitude + b.longitude + b.latitude).isNotNull(), distance
    )


def bearing(a: Point, b: Point) -> Column:
    """Return the initial great-circle bearing from ``a`` to ``b``, clockwise from north in (-180, 180]."""
    lat_a = radians(a.latitude)
    lat_b = radians(b.latitude)
    delta_lon = radians(b.longitude - a.longitude)
    north = cos(lat_a) * sin(lat_b) - sin(lat_a) * cos(lat_b) * cos(delta_lon)
    return F.degrees(atan2(sin(delta_lon) * cos(lat_b), north))


def destination_point(start: Point, course: Column, km: Column) -> Point:
    """Return the point ``km`` from ``start`` along the great circle with initial bearing ``course``."""
    lat_rad = radians(start.latitude)
    course_rad = radians(course)
    arc_rad = km / EARTH_RADIUS_KM
    north = sin(arc_rad) * cos(course_rad)
    east = sin(arc_rad) * sin(course_rad)
    axial = sin(lat_rad) * cos(arc_rad) + cos(lat_rad) * north
    radial = cos(lat_rad) * cos(arc_rad) - sin(lat_rad) * north
    return Point(
        wrap_degrees(start.longitude + F.degrees(atan2(east, radial))),
        F.degrees(atan2(axial, hypot(east, radial))),
    )


def interpolate(a: Point, b: Point, fraction: Column) -> Point:
    """Interpolate linearly in degrees from ``a`` to ``b`` by ``fraction``, using the shorter longitude span."""
    return Point(
        wrap_degrees(a.longitude + wrap_degrees(b.longitude - a.longitude) * fraction),
        a.latitude + (b.latitude - a.latitude) * fraction,
    )


def map_cell(
    position: Point, cells_per_degree: int = 1, degrees: int = 1
) -> tuple[Column, Column]:
    """Return ``cell_x`` and ``cell_y`` on a grid sized by ``cells_per_degree`` or by ``degrees`` per cell."""
    return (
        floor(position.longitude * cells_per_degree / degrees)
        .cast("int")
        .alias("cell_x"),
        floor(position.latitude * cells_per_degree / degrees)
        .cast("int")
        .alias("cell_y"),
    )


def grid_cell_id(position: Point, cells_per_degree: int) -> Column:
    """Return the row-major ID of the grid cell containing a position, wrapping at the antimeridian."""
    num_columns = 360 * cells_per_degree
    column_index = pmod(
        floor((position.longitude + 180) * cells_per_degree), lit(num_columns)
    )
    return (
        floor((position.latitude + 90) * cells_per_degree) * num_columns + column_index
    )
