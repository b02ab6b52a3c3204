"""Pure-Python spherical geometry, using different formulas from the library. Positions are (longitude, latitude)."""

import math

from pyspark.sql import Row

RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(RADIUS_KM)

Position = tuple[float, float]


def position(row: Row) -> Position:
    """Return the ``longitude`` and ``latitude`` of a result row."""
    return row.longitude, row.latitude


def km_between(a: Position, b: Position) -> float:
    """Return the great-circle distance in kilometres, computed from the chord length."""
    return (
        2
        * RADIUS_KM
        * math.asin(min(math.dist(_unit_vector(a), _unit_vector(b)) / 2, 1))
    )


def offset(centre: Position, east_km: float, north_km: float) -> Position:
    """Project an east/north offset in the tangent plane at ``centre`` onto the sphere."""
    longitude, latitude = centre
    axes = (
        _unit_vector(centre),
        _unit_vector((longitude + 90, 0)),
        _unit_vector((longitude, latitude + 90)),
    )
    x, y, z = (
        up * RADIUS_KM + east * east_km + north * north_km
        for up, east, north in zip(*axes, strict=True)
    )
    return math.degrees(math.atan2(y, x)), math.degrees(math.atan2(z, math.hypot(x, y)))


def interpolate_position(a: Position, b: Position, fraction: float) -> Position:
    """Interpolate linearly in degrees, taking the shorter arc in longitude."""
    return (
        a[0] + ((b[0] - a[0] + 180) % 360 - 180) * fraction,
        a[1] + (b[1] - a[1]) * fraction,
    )


def _unit_vector(point: Position) -> tuple[float, float, float]:
    longitude, latitude = map(math.radians, point)
    return (
        math.cos(latitude) * math.cos(longitude),
        math.cos(latitude) * math.sin(longitude),
        math.sin(latitude),
    )
