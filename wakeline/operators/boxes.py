"""Bounding box filtering and routing. Bounds are inclusive; an area crossing the antimeridian needs two boxes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    isnan,
    struct,
)

from wakeline.functions.geo import point_from_columns
from wakeline.functions.logic import all_of, any_of
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.spatial import (
    MAP_CELL_COLUMNS,
    explode_box_cells,
    flat_cell,
)
from wakeline.schemas import POSITION_COLUMNS

_CELLS_PER_DEGREE = 0.25


class BoundingBox(NamedTuple):
    """An area defined by latitude and longitude bounds."""

    min_latitude: float
    max_latitude: float
    min_longitude: float
    max_longitude: float


def filter_within_boxes(
    positions: DataFrame, boxes: Sequence[BoundingBox]
) -> DataFrame:
    """Return the rows inside any of a small number of boxes. The predicates are pushed down to Parquet scans."""
    return positions.filter(
        any_of(_box_contains_position(box._asdict()) for box in boxes)
    )


def route_to_subscribers(positions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Emit each row once per ``subscriber`` that has at least one box containing it.

    Boxes are indexed by map cell, so a row is only tested against those in its cell. Duplicate rows are preserved.
    """
    bounds = [(col(f"min_{axis}"), col(f"max_{axis}")) for axis in POSITION_COLUMNS]
    valid_subscriptions = subscriptions.filter(
        all_of((low <= high) & ~isnan(high) for low, high in bounds)
    )
    cell_index = (
        explode_box_cells(
            valid_subscriptions,
            point_from_columns("min_"),
            point_from_columns("max_"),
            _CELLS_PER_DEGREE,
        )
        .groupBy(*MAP_CELL_COLUMNS)
        .agg(collect_list(struct("subscriber", *BoundingBox._fields)).alias("boxes"))
    )
    candidates = lookup_join(
        positions.withColumns(flat_cell(point_from_columns(), _CELLS_PER_DEGREE)),
        cell_index,
        MAP_CELL_COLUMNS,
    )
    subscribers = array_distinct(
        F.filter("boxes", _box_contains_position)["subscriber"]
    )
    return candidates.select(
        explode(subscribers).alias("subscriber"), *positions.columns
    )


def _box_contains_position(box: Column | dict[str, float]) -> Column:
    return all_of(
        col(axis).between(box[f"min_{axis}"], box[f"max_{axis}"])
        for axis in POSITION_COLUMNS
    )
