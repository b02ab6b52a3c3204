"""Count vessel crossings of passage lines. Legs and lines are straight segments in longitude/latitude space."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    signum,
    when,
)

from wakeline.functions.geo import Point, point_from_columns
from wakeline.functions.logic import all_of, any_of
from wakeline.functions.numbers import is_finite
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.spatial import (
    MAP_CELL_COLUMNS,
    explode_box_cells,
    flat_cell,
)
from wakeline.operators.tracks import with_plausible_legs

_CELLS_PER_DEGREE = 4


def count_line_crossings(fixes: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the plausible legs and distinct vessels crossing each line, per day and direction (looking from a to b)."""
    a, b = (
        Point(col(f"longitude_{endpoint}"), col(f"latitude_{endpoint}"))
        for endpoint in "ab"
    )
    start = point_from_columns("previous.")
    end = point_from_columns()
    valid_lines = lines.filter(
        all_of(map(is_finite, (*a, *b)))
        & any_of(p != q for p, q in zip(a, b, strict=True))
    )
    legs = with_plausible_legs(fixes).filter(
        col("plausible") & (F.abs(end.longitude - start.longitude) <= 180)
    )
    candidate_pairs = lookup_join(
        _explode_bbox_cells(legs, start, end),
        _explode_bbox_cells(valid_lines, a, b),
        MAP_CELL_COLUMNS,
    )

    # Two bounding boxes can share several cells. Deduplicate pairs by keeping only the south-west shared cell.
    overlap_corner = Point(*map(greatest, _south_west(a, b), _south_west(start, end)))
    is_reference_cell = all_of(
        col(axis) == cell
        for axis, cell in flat_cell(overlap_corner, _CELLS_PER_DEGREE).items()
    )
    starts_left = _cross_product(a, b, start) >= 0
    ends_left = _cross_product(a, b, end) >= 0
    line_straddles_leg = (
        signum(_cross_product(start, end, a)) * signum(_cross_product(start, end, b))
        <= 0
    )
    direction = when(ends_left, "to_left").otherwise("to_right")
    return (
        candidate_pairs.filter(
            (starts_left != ends_left) & line_straddles_leg & is_reference_cell
        )
        .groupBy(
            "line_id",
            col("fix_day").alias("crossing_day"),
            direction.alias("direction"),
        )
        .agg(count("*").alias("crossings"), count_distinct("mmsi").alias("vessels"))
    )


def _south_west(a: Point, b: Point) -> Point:
    return Point(*map(least, a, b))


def _explode_bbox_cells(segments: DataFrame, a: Point, b: Point) -> DataFrame:
    return explode_box_cells(
        segments, _south_west(a, b), Point(*map(greatest, a, b)), _CELLS_PER_DEGREE
    )


def _cross_product(a: Point, b: Point, c: Point) -> Column:
    """Return the 2D cross product: positive if ``c`` is left of the line from ``a`` to ``b``, and 0 if collinear."""
    (ax, ay), (bx, by), (cx, cy) = a, b, c
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
