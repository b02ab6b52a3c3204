"""Detect anchorages and rendezvous areas by clustering vessel stops outside ports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftright,
)

from wakeline.functions.geo import map_cell, point_from_columns
from wakeline.functions.times import HOUR, seconds_between
from wakeline.operators.core.graphs import connected_components
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.port_lookup import filter_at_sea
from wakeline.sources.scratch import materialize

CELLS_PER_DEGREE = 64
MIN_VESSELS = 2

_CELLS_PER_180_DEGREES = 180 * CELLS_PER_DEGREE
_ROW_BITS = 16
# Adjacency is symmetric, so only four of the eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def discover_anchorages(stops: DataFrame, ports: DataFrame) -> DataFrame:
    """Return connected components of adjacent cells where multiple vessels stopped, keyed by their south-west cell."""
    offshore_stops = filter_at_sea(stops, ports).select(
        "mmsi",
        seconds_between("start_time", "end_time").alias("seconds"),
        _encode_cell(*map_cell(point_from_columns(), CELLS_PER_DEGREE)).alias("node"),
    )
    offshore_stops = materialize(offshore_stops)
    cells = offshore_stops.select("node").distinct()
    x, y = _decode_cell(col("node"))
    neighbour_edges = cells.select(
        col("node").alias("source"),
        explode(
            array(*(_encode_cell(x + dx, y + dy) for dx, dy in _NEIGHBOUR_OFFSETS))
        ).alias("target"),
    )
    components = connected_components(
        neighbour_edges.join(cells.toDF("target"), "target", "left_semi")
    )
    return (
        lookup_join(offshore_stops, components, ["node"], "left")
        .groupBy(*_decode_cell(coalesce("component", "node")))
        .agg(
            count_distinct("node").alias("cells"),
            count("*").alias("stops"),
            count_distinct("mmsi").alias("vessels"),
            (F.sum("seconds") / HOUR).alias("stop_hours"),
        )
        .filter(col("vessels") >= MIN_VESSELS)
    )


def _encode_cell(x: Column, y: Column) -> Column:
    """Encode a cell as a single integer that wraps at the antimeridian and sorts by x, then y."""
    return (
        shiftleft(
            pmod(x + _CELLS_PER_180_DEGREES, lit(2 * _CELLS_PER_180_DEGREES)).cast(
                "bigint"
            ),
            _ROW_BITS,
        )
        + y
        + _CELLS_PER_180_DEGREES
    )


def _decode_cell(cell_id: Column) -> tuple[Column, Column]:
    return (
        (shiftright(cell_id, _ROW_BITS) - _CELLS_PER_180_DEGREES)
        .cast("int")
        .alias("cell_x"),
        (cell_id % 2**_ROW_BITS - _CELLS_PER_180_DEGREES).cast("int").alias("cell_y"),
    )
