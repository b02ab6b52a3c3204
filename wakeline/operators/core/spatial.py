"""Grid indexes that turn spatial predicates into equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    shiftleft,
    sin,
    struct,
    when,
)

from wakeline.functions.geo import KM_PER_DEGREE, Point, point_from_columns
from wakeline.functions.numbers import clamp
from wakeline.operators.core.columns import with_columns_once
from wakeline.operators.core.joins import PAIR_SHARD_ROWS, sharded_join

MAP_CELL_COLUMNS = ("cell_x", "cell_y")

# Prevents rounding errors from excluding a position exactly on the boundary of a search circle.
_EPSILON_DEGREES = 1e-9


def flat_cell(position: Point, per_degree: float) -> dict[str, Column]:
    """Return ``cell_x`` and ``cell_y`` on a regular degree grid. Out-of-range positions are clamped to the border cells."""
    return {
        "cell_x": floor(clamp(position.longitude, -180.0, 180.0) * per_degree).cast(
            "int"
        ),
        "cell_y": floor(clamp(position.latitude, -90.0, 90.0) * per_degree).cast("int"),
    }


def explode_box_cells(
    rows: DataFrame, low: Point, high: Point, per_degree: float
) -> DataFrame:
    """Explode each row into one row per ``flat_cell`` that intersects its bounding box from ``low`` to ``high``."""
    min_cell = flat_cell(low, per_degree)
    max_cell = flat_cell(high, per_degree)
    for axis in MAP_CELL_COLUMNS:
        rows = rows.withColumn(axis, explode(sequence(min_cell[axis], max_cell[axis])))
    return rows


class SphereGrid:
    """An approximately equal-area grid of latitude bands, each divided into as many columns as fit.

    Columns wrap at the antimeridian and reduce to one at the poles, so neither needs special handling.
    """

    def __init__(self, cell_km: float) -> None:
        self._height = cell_km / KM_PER_DEGREE

    def cell(self, position: Point) -> Column:
        """Return the id of the cell that contains ``position``."""
        band = self._band(position.latitude)
        columns = self._columns(band)
        return self._id(band, self._column(position.longitude, columns), columns)

    def cover(
        self, rows: DataFrame, centre: Point, radius_km: Column | float
    ) -> DataFrame:
        """Explode each row into one row per ``cell`` that may contain a position within ``radius_km`` of ``centre``."""
        radius_degrees = lit(radius_km) / KM_PER_DEGREE + _EPSILON_DEGREES
        longitude_delta = degrees(
            asin(sin(radians(radius_degrees)) / cos(radians(centre.latitude)))
        )
        half_width = when(
            F.abs(centre.latitude) + radius_degrees < 89.999, longitude_delta
        ).otherwise(180.0)
        south, north = (
            self._band(clamp(centre.latitude + sign * radius_degrees, -90.0, 90.0))
            for sign in (-1, 1)
        )
        band, columns = col("_band"), col("_columns")
        west, east = (
            self._column(centre.longitude + sign * col("_width"), columns)
            for sign in (-1, 1)
        )
        return (
            rows.withColumn("_width", half_width)
            .withColumn("_band", explode(sequence(south, north)))
            .withColumn("_columns", self._columns(band))
            .withColumn(
                "_column", explode(sequence(west, least(east, west + columns - 1)))
            )
            .select(
                *rows.columns, self._id(band, col("_column"), columns).alias("cell")
            )
        )

    def _band(self, latitude: Column) -> Column:
        return floor((latitude + 90) / self._height)

    def _columns(self, band: Column) -> Column:
        mid_latitude = radians((band + 0.5) * self._height - 90)
        return greatest(floor(cos(mid_latitude) * (360 / self._height)), lit(1))

    @staticmethod
    def _column(longitude: Column, columns: Column) -> Column:
        return floor((longitude + 180) / 360 * columns)

    @staticmethod
    def _id(band: Column, column: Column, columns: Column) -> Column:
        return shiftleft(band, 32) + pmod(column, columns)


def find_nearby_candidates(
    queries: DataFrame, targets: DataFrame, on: Sequence[str], radius_km: float
) -> DataFrame:
    """Return pairs of a query point ``a`` and a target ``b`` that share the ``on`` keys and may be within ``radius_km``.

    Every pair within the radius appears exactly once; the caller applies the exact distance filter. Cells are as
    wide as the search circle, so each query probes about four and the candidate count stays proportional to the
    true matches. Hot cells are split across tasks. ``targets`` is read more than once.
    """
    grid = SphereGrid(2 * radius_km)
    return _join_on_cell(
        grid.cover(queries, point_from_columns(), radius_km),
        targets.withColumn("cell", grid.cell(point_from_columns())),
        on,
        radius_km,
    )


def find_nearby_pairs(
    rows: DataFrame, key: str, on: Sequence[str], radius_km: float
) -> DataFrame:
    """Self-join variant of ``find_nearby_candidates``, where ``a`` has the smaller ``key``.

    For two rows in different cells, only the one with the smaller cell id probes the other, which avoids duplicates.
    """
    grid = SphereGrid(2 * radius_km)
    indexed = rows.withColumn("cell", grid.cell(point_from_columns()))
    forward_cells = grid.cover(
        indexed.withColumnRenamed("cell", "_home"), point_from_columns(), radius_km
    ).filter("cell >= _home")
    probes = forward_cells.withColumn("_away", col("cell") > col("_home")).drop("_home")
    candidates = _join_on_cell(probes, indexed, on, radius_km).withColumnsRenamed(
        {"a": "guest", "b": "host"}
    )
    probe = col("guest").dropFields("_away")
    target = col("host")
    is_ordered = probe[key] < target[key]
    pairs = candidates.filter(
        is_ordered | (col("guest._away") & (probe[key] > target[key]))
    )
    pair_columns = {
        "a": when(is_ordered, probe).otherwise(target),
        "b": when(is_ordered, target).otherwise(probe),
    }
    return with_columns_once(pairs, pair_columns).select(*on, *pair_columns)


def _join_on_cell(
    probes: DataFrame, targets: DataFrame, on: Sequence[str], radius_km: float
) -> DataFrame:
    """Join ``probes`` (as ``a``) to ``targets`` (as ``b``) by ``on`` and ``cell``, prefiltering by latitude difference."""
    join_keys = [*on, "cell"]

    def pack_as_struct(side: DataFrame, name: str) -> DataFrame:
        return side.select(
            *join_keys,
            struct(
                *(column for column in side.columns if column not in join_keys)
            ).alias(name)
        )

    in_latitude_range = (
        F.abs(col("a.latitude") - col("b.latitude"))
        <= radius_km / KM_PER_DEGREE + _EPSILON_DEGREES
    )
    joined = sharded_join(
        pack_as_struct(targets, "b"),
        pack_as_struct(probes, "a"),
        join_keys,
        "inner",
        PAIR_SHARD_ROWS,
    )
    return joined.filter(in_latitude_range).drop("cell")
