"""Geofencing for sea zones. Zones are planar longitude/latitude polygons, and containment uses the even-odd rule."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    forall,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)

from wakeline.functions.geo import point_from_columns, point_from_struct
from wakeline.functions.logic import all_of, is_true
from wakeline.functions.numbers import clamp, is_finite
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.ordered import Ordering, collapse_runs, with_neighbours
from wakeline.operators.core.spatial import (
    MAP_CELL_COLUMNS,
    explode_box_cells,
    flat_cell,
)
from wakeline.operators.fixes import TRACK_ORDERING
from wakeline.operators.tracks import MAX_LEG_SECONDS, follows_within, with_previous_fix
from wakeline.schemas import FIX_KEY, POSITION_COLUMNS
from wakeline.sources.scratch import materialize

_FIX_POSITION_COLUMNS = (*FIX_KEY, "fix_day", *POSITION_COLUMNS)
_CELLS_PER_DEGREE = 2
# Latitude strips are as narrow as possible while the average edge spans at most this many of them.
_STRIPS_PER_EDGE = 3
_USUAL_EDGES = 4


class ZoneIndex(NamedTuple):
    """Spatial index for zone lookups: bounding boxes, and polygon edges grouped by latitude strip."""

    boxes: DataFrame
    edges: DataFrame


def index_zones(zones: DataFrame) -> ZoneIndex:
    """Build and materialize the zone index so that a stream can reuse it across micro-batches."""
    polygons = materialize(_build_polygons(zones))
    return ZoneIndex(polygons.drop("edges"), materialize(_edges_by_strip(polygons)))


def join_zones(positions: DataFrame, zones: DataFrame | ZoneIndex) -> DataFrame:
    """Join each position to every zone that contains it, adding ``zone_id`` and ``speed_limit``.

    A grid join finds candidate zones by bounding box, followed by a ray-casting point-in-polygon test. Each
    zone is divided into latitude strips, whose number grows with its edge count, so only a few edges are tested
    per position even for polygons with thousands of edges.
    """
    index = zones if isinstance(zones, ZoneIndex) else index_zones(zones)
    bbox_cells = explode_box_cells(
        index.boxes,
        point_from_columns("min_"),
        point_from_columns("max_"),
        _CELLS_PER_DEGREE,
    )
    is_in_bbox = all_of(
        col(axis).between(col(f"min_{axis}"), col(f"max_{axis}"))
        for axis in POSITION_COLUMNS
    )
    candidates = (
        lookup_join(
            positions.withColumns(flat_cell(point_from_columns(), _CELLS_PER_DEGREE)),
            bbox_cells,
            MAP_CELL_COLUMNS,
        )
        .filter(is_in_bbox)
        .select(
            *positions.columns,
            "zone_id",
            "speed_limit",
            _strip_index(col("latitude")).alias("strip"),
        )
    )
    return (
        lookup_join(candidates, index.edges, ["zone_id", "strip"])
        .filter(_count_ray_crossings() % 2 == 1)
        .drop("strip", "edges")
    )


def detect_zone_visits(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per continuous vessel visit to a zone. A fix outside the zone or a reporting gap ends a visit."""

    def is_same_visit(before: Column, after: Column) -> Column:
        return (before["fix_time"] == after["previous_time"]) & follows_within(
            MAX_LEG_SECONDS, before, after
        )

    visit_ordering = Ordering(("zone_id", "mmsi"), "fix_time", "fix_day")
    fixes_with_previous = with_previous_fix(fixes).select(
        *_FIX_POSITION_COLUMNS, col("previous.fix_time").alias("previous_time")
    )
    return collapse_runs(
        join_zones(fixes_with_previous, zones),
        visit_ordering,
        is_same_visit,
        ["previous_time"],
    ).select(
        "zone_id",
        "mmsi",
        col("first.fix_time").alias("first_time"),
        col("last.fix_time").alias("last_time"),
        col("rows").alias("fixes"),
    )


def detect_zone_transitions(
    fixes: DataFrame, zones: DataFrame | ZoneIndex
) -> DataFrame:
    """Return an ``enter`` event at a vessel's first fix inside a zone and an ``exit`` at its first fix back outside."""
    # Each fix in a zone emits +1 at its own time and -1 at the next fix's. These cancel while the vessel stays inside.
    deltas = array(
        struct(col("fix_time"), lit(1).alias("change")),
        struct(col("next_time").alias("fix_time"), lit(-1).alias("change")),
    )
    fixes_with_next = with_neighbours(fixes, TRACK_ORDERING).select(
        *_FIX_POSITION_COLUMNS, col("next.fix_time").alias("next_time")
    )
    return (
        join_zones(fixes_with_next, zones)
        .select("mmsi", "zone_id", inline(deltas))
        .groupBy(*FIX_KEY, "zone_id")
        .agg(
            when(F.sum("change") > 0, "enter")
            .when(F.sum("change") < 0, "exit")
            .alias("transition")
        )
        .filter("fix_time IS NOT NULL AND transition IS NOT NULL")
    )


def compute_speed_compliance(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute speed compliance metrics per vessel for each zone with a speed limit."""
    is_speeding = col("sog") > col("speed_limit")
    return (
        join_zones(
            fixes.filter(col("sog").isNotNull()),
            zones.filter(col("speed_limit").isNotNull()),
        )
        .groupBy("zone_id", "mmsi")
        .agg(
            count("*").alias("fixes"),
            count_if(is_speeding).alias("speeding_fixes"),
            F.max("sog").alias("max_sog"),
            F.min(when(is_speeding, col("fix_time"))).alias("first_breach"),
            (count_if(~is_speeding) / count("*")).alias("compliance"),
        )
    )


def _build_polygons(zones: DataFrame) -> DataFrame:
    """Compute each zone's ``edges``, bounding box and number of ``strips``, dropping degenerate polygons."""
    has_finite_vertices = forall(
        "ring",
        lambda vertex: all_of(is_finite(vertex[axis]) for axis in POSITION_COLUMNS),
    )
    next_vertices = concat(F.slice("ring", 2, size("ring")), F.slice("ring", 1, 1))
    polygons = zones.filter((size("ring") >= 3) & has_finite_vertices).select(
        "zone_id",
        "speed_limit",
        zip_with("ring", next_vertices, _build_edge).alias("edges"),
        *(array_min(f"ring.{axis}").alias(f"min_{axis}") for axis in POSITION_COLUMNS),
        *(array_max(f"ring.{axis}").alias(f"max_{axis}") for axis in POSITION_COLUMNS),
    )
    total_edge_height = aggregate(
        "edges", lit(0.0), lambda acc, edge: acc + F.abs(edge["end_y"] - edge["y"])
    )
    num_strips = (
        _STRIPS_PER_EDGE
        * size("edges")
        * try_divide(col("max_latitude") - col("min_latitude"), total_edge_height)
    )
    return polygons.filter("min_latitude < max_latitude").withColumn(
        "strips", ceil(num_strips)
    )


def _build_edge(start: Column, end: Column) -> Column:
    (x, y), (end_x, end_y) = point_from_struct(start), point_from_struct(end)
    return struct(
        x.alias("x"),
        y.alias("y"),
        end_y.alias("end_y"),
        try_divide(end_x - x, end_y - y).alias("slope"),
    )


def _strip_index(latitude: Column) -> Column:
    height_fraction = try_divide(
        latitude - col("min_latitude"), col("max_latitude") - col("min_latitude")
    )
    return floor(clamp(height_fraction, 0.0, 1.0) * col("strips"))


def _edges_by_strip(polygons: DataFrame) -> DataFrame:
    start, end = col("edge.y"), col("edge.end_y")
    return (
        polygons.withColumn("edge", explode("edges"))
        .filter(start != end)
        .select(
            "zone_id",
            "edge",
            explode(sequence(_strip_index(start), _strip_index(end))).alias("strip"),
        )
        .groupBy("zone_id", "strip")
        .agg(collect_list("edge").alias("edges"))
    )


def _count_ray_crossings() -> Column:
    """Count the ``edges`` that intersect a ray cast east from the row's position."""
    x, y = point_from_columns()

    def intersects_ray(edge: Column) -> Column:
        return ((edge["y"] > y) != (edge["end_y"] > y)) & (
            x < edge["x"] + (y - edge["y"]) * edge["slope"]
        )

    # Unroll the test for short arrays: Spark interprets higher-order functions, which is several times slower.
    unrolled_count = sum(
        is_true(intersects_ray(get("edges", i))).cast("int")
        for i in range(_USUAL_EDGES)
    )
    return when(size("edges") <= _USUAL_EDGES, unrolled_count).otherwise(
        size(F.filter("edges", intersects_ray))
    )
