"""Build a shipping lane network from vessel tracks.

A *waypoint* (node) is the mean position of the traffic in a small grid cell, and an *edge* connects consecutive
waypoints on a vessel's track. A *lane* is a non-branching chain of edges, so every track follows the network.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    every,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wakeline.functions.geo import (
    KMH_PER_KNOT,
    distance_km,
    grid_cell_id,
    interpolate,
    point_from_columns,
)
from wakeline.kernels import networks
from wakeline.operators.port_lookup import with_port
from wakeline.operators.tracks import UNDER_WAY_KNOTS, with_plausible_legs
from wakeline.schemas import POSITION_COLUMNS
from wakeline.sources.scratch import materialize

CELLS_PER_DEGREE = 32
STEP_KM = 1.5
# Tile width in cells. Lanes are split at tile borders, so the tile size bounds the number of edges per task.
TILE_CELLS = 64
# Minimum number of distinct vessels for each lane class.
LANE_CLASSES = {"main": 10, "regular": 2, "occasional": 1}

_SIDES = ("source", "target")
_WAYPOINT_COLUMNS = ("waypoint", *POSITION_COLUMNS, "port_id")


def build_lane_network(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Return one row per directed lane, with its end waypoints and their ports, its length and its traffic.

    ``via`` lists the intermediate positions. ``transits`` and ``vessels`` are the minimums over the lane's edges.
    """
    transitions = materialize(_aggregate_cell_transitions(fixes))
    waypoints = materialize(_build_waypoints(transitions, ports))
    sources = waypoints.select(
        col("waypoint").alias("source"), struct(*_WAYPOINT_COLUMNS).alias("from")
    )
    targets = waypoints.select(
        col("waypoint").alias("target"), struct(*_WAYPOINT_COLUMNS).alias("to")
    )
    edges = transitions.where("source != target").select(
        "source", "target", "transits", "vessels", "speed_kmh"
    )
    edges = edges.join(waypoints.selectExpr("waypoint AS target", "goes_on"), "target")
    chained_edges = edges.groupBy(_tile_id(col("source"))).applyInPandas(
        networks.chain_edges,
        StructType([*edges.schema]).add("chain", "long").add("place", "long"),
    )

    edge_km = distance_km(point_from_columns("from."), point_from_columns("to."))
    first = min_by("from", "place")
    last = max_by("to", "place")
    via_point = when(
        col("place") > 0,
        struct("place", struct(*point_from_columns("from.").named()).alias("position")),
    )
    lane_class = coalesce(
        *(
            when(F.min("vessels") >= min_vessels, name)
            for name, min_vessels in LANE_CLASSES.items()
        )
    )
    lanes = (
        chained_edges.join(sources, "source")
        .join(targets, "target")
        .groupBy(_tile_id(col("source")).alias("tile"), "chain")
    )
    return lanes.agg(
        *(
            endpoint[name].alias(f"{side}_{name}")
            for side, endpoint in (("from", first), ("to", last))
            for name in _WAYPOINT_COLUMNS
        ),
        F.sum(edge_km).alias("length_km"),
        F.sum(
            edge_km / greatest("speed_kmh", lit(UNDER_WAY_KNOTS * KMH_PER_KNOT))
        ).alias("travel_hours"),
        F.min("transits").alias("transits"),
        F.min("vessels").alias("vessels"),
        lane_class.alias("lane_class"),
        sort_array(collect_list(via_point))["position"].alias("via"),
    ).drop("tile", "chain")


def _aggregate_cell_transitions(fixes: DataFrame) -> DataFrame:
    """Aggregate traffic and sum start and end coordinates per source and target cell, including self-loops."""
    # Interpolate legs in short steps so that edges connect adjacent cells regardless of reporting frequency.
    legs = with_plausible_legs(fixes).where(col("plausible") & (col("distance_km") > 0))
    steps = legs.withColumn("steps", ceil(col("distance_km") / STEP_KM)).withColumn(
        "step", explode(sequence(lit(1), "steps"))
    )
    start, end = (
        interpolate(
            point_from_columns("previous."),
            point_from_columns(),
            (col("step") - offset) / col("steps"),
        )
        for offset in (1, 0)
    )
    return (
        steps.select(
            "mmsi", "speed_kmh", *start.named("source_"), *end.named("target_")
        )
        .groupBy(
            *(
                grid_cell_id(point_from_columns(f"{side}_"), CELLS_PER_DEGREE).alias(
                    side
                )
                for side in _SIDES
            )
        )
        .agg(
            count("*").alias("transits"),
            count_distinct("mmsi").alias("vessels"),
            avg("speed_kmh").alias("speed_kmh"),
            *(
                F.sum(f"{side}_{axis}").alias(f"{side}_{axis}")
                for side in _SIDES
                for axis in POSITION_COLUMNS
            ),
        )
    )


def _build_waypoints(transitions: DataFrame, ports: DataFrame) -> DataFrame:
    """Build a waypoint for each cell where a step starts or ends. ``goes_on`` flags pass-through waypoints."""
    endpoints = (
        struct(col(side).alias("waypoint"), *point_from_columns(f"{side}_").named())
        for side in _SIDES
    )
    predecessors, successors = (
        sort_array(collect_set(nullif(col(side), col("waypoint")))) for side in _SIDES
    )
    is_one_way = (
        (size(predecessors) == 1)
        & (size(successors) == 1)
        & (predecessors != successors)
    )
    is_two_way = (size(predecessors) == 2) & (predecessors == successors)
    cells = (
        transitions.select("*", inline(array(*endpoints)))
        .groupBy("waypoint")
        .agg(
            *(
                (F.sum(axis) / F.sum("transits")).alias(axis)
                for axis in POSITION_COLUMNS
            ),
            (
                (is_one_way | is_two_way)
                & every(_tile_id(col("source")) == _tile_id(col("waypoint")))
            ).alias("goes_on"),
        )
    )
    return with_port(cells, ports).withColumn(
        "goes_on", col("goes_on") & isnull("port_id")
    )


def _tile_id(cell: Column) -> Column:
    cells_per_row = 360 * CELLS_PER_DEGREE
    return floor(cell / cells_per_row / TILE_CELLS) * cells_per_row + floor(
        cell % cells_per_row / TILE_CELLS
    )
