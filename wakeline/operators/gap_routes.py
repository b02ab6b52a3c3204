"""Impute routes across reporting gaps from the tracks of other vessels that sailed between the same endpoints.

The best-matching passage is the gap's *precedent*. Only the grid cells at the gap's endpoints are searched, so cost
is independent of the distance between them. The match provides the geometry, and the vessel's own speed the timing.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.functions.geo import (
    EARTH_RADIUS_KM,
    KMH_PER_KNOT,
    Point,
    bearing,
    distance_km,
    grid_cell_id,
    interpolate,
    point_from_columns,
    point_from_struct,
    destination_point,
    wrap_degrees,
)
from wakeline.functions.numbers import clamp
from wakeline.functions.times import DAY, HOUR, shift_time
from wakeline.kernels.passages import SearchParams, find_best_passages
from wakeline.operators.core.joins import PAIR_SHARD_ROWS, range_join, lookup_join
from wakeline.operators.core.ordered import with_running_sum
from wakeline.operators.fixes import TRACK_ORDERING
from wakeline.operators.tracks import MAX_SPEED_KMH, UNDER_WAY_KNOTS, with_segments
from wakeline.schemas import POSITION_COLUMNS
from wakeline.sources.scratch import materialize

CELLS_PER_DEGREE = 8
SAMPLE_KM = 2.0
VISIT_KM = 20.0
# Limits on a matching passage's endpoint error and length, relative to the distance between the gap's endpoints.
MAX_ENDPOINT_ERROR_RATIO = 0.25
MAX_DETOUR_RATIO = 2.0
# Shorter passages are preferred. Each kilometre of endpoint error adds this many kilometres to the cost.
ENDPOINT_ERROR_WEIGHT = 3.0
DIRECT_STEP_KM = 10.0
# These two affect only partitioning, not results. A search task takes SEARCH_GAIN times the rows of a pairing task.
SEARCH_GAIN = 125
AREAS_PER_DEGREE = 1

_GAP_KEY = ["mmsi", "start_time"]
_TRACK_KEY = ["other", "segment_no"]
_SIDES = ("start", "end")


def impute_routes(gaps: DataFrame, fixes: DataFrame) -> DataFrame:
    """Impute the route across each gap as timestamped points from its first fix to its last.

    ``method`` is ``lanes`` if another vessel's continuous track connects the endpoints, ``direct`` for the great-circle
    fallback, and ``impossible`` if the implied speed exceeds ``MAX_SPEED_KMH``. Vessels are assumed to travel at
    cruising speed, or faster if required, and to spend any remaining time at the end, as when waiting for a berth.
    """
    gaps = materialize(
        gaps.withColumn(
            "possible", col("distance_km") * HOUR <= MAX_SPEED_KMH * col("seconds")
        )
    )
    leg_km = coalesce(
        distance_km(point_from_columns("previous."), point_from_columns()), lit(0.0)
    )
    legs = materialize(with_segments(fixes).drop("first").withColumn("leg_km", leg_km))
    tracks = with_running_sum(
        legs, TRACK_ORDERING, "leg_km", "log_km"
    ).withColumnRenamed("mmsi", "other")
    matches = _precedents(
        gaps.where("possible"), materialize(_sample_cell_visits(tracks))
    )
    method = (
        when(isnotnull("other"), "lanes")
        .when(col("possible"), "direct")
        .otherwise("impossible")
    )
    classified_gaps = materialize(
        gaps.join(matches, _GAP_KEY, "left").withColumn("method", method)
    )

    def select_points(df: DataFrame, fraction: Column, position: Point) -> DataFrame:
        return df.select(
            *_GAP_KEY,
            "end_time",
            "seconds",
            "method",
            fraction.alias("share"),
            *position.named(),
        )

    endpoints = (
        select_points(
            classified_gaps, lit(float(fraction)), point_from_columns(f"{side}_")
        )
        for fraction, side in enumerate(_SIDES)
    )
    waypoints = select_points(
        *_impute_from_matched_track(classified_gaps, tracks)
    ), select_points(*_impute_great_circle(classified_gaps))
    return _interpolate_timestamps(
        reduce(DataFrame.union, [*endpoints, *waypoints]), fixes
    )


def _interpolate_timestamps(route_points: DataFrame, fixes: DataFrame) -> DataFrame:
    """Number each route's points and estimate their timestamps. The final position is repeated if the vessel waits."""
    # Weight the mean speed by distance so that slow manoeuvres have little effect on it.
    cruising_kmh = (KMH_PER_KNOT * F.sum(col("sog") ** 2) / F.sum("sog")).alias(
        "cruising_kmh"
    )
    speeds = materialize(
        fixes.where(col("sog") >= UNDER_WAY_KNOTS).groupBy("mmsi").agg(cruising_kmh)
    )
    gap_window = Window.partitionBy(*_GAP_KEY)
    ordered_window = Window.partitionBy(*_GAP_KEY).orderBy("share")
    step_km = distance_km(
        point_from_struct(lag(struct(*POSITION_COLUMNS)).over(ordered_window)),
        point_from_columns(),
    )
    max_seconds_per_km = try_divide(col("seconds"), F.sum("step_km").over(gap_window))
    elapsed = F.sum("step_km").over(ordered_window) * least(
        max_seconds_per_km, HOUR / col("cruising_kmh")
    )
    arrives_early = (col("share") == 1) & (col("elapsed") < col("seconds"))
    return (
        lookup_join(route_points, speeds, ["mmsi"], "left")
        .withColumn("step_km", step_km)
        .withColumn("elapsed", coalesce(F.round(elapsed).cast("bigint"), lit(0)))
        .withColumn(
            "elapsed",
            explode(
                when(arrives_early, array("elapsed", "seconds")).otherwise(
                    array("elapsed")
                )
            ),
        )
        .select(
            *_GAP_KEY,
            "end_time",
            (row_number().over(gap_window.orderBy("share", "elapsed")) - 1).alias(
                "point_no"
            ),
            shift_time("start_time", col("elapsed")).alias("estimated_time"),
            *POSITION_COLUMNS,
            "method",
        )
    )


def _sample_cell_visits(tracks: DataFrame) -> DataFrame:
    """Collect each track's ``samples`` by ``cell`` and ``visit`` (cumulative distance bucketed by ``VISIT_KM``)."""
    num_steps = greatest(ceil(col("leg_km") / SAMPLE_KM), lit(1))
    fraction_from_end = col("step") / num_steps
    previous_point = point_from_struct(
        coalesce("previous", struct("fix_time", *POSITION_COLUMNS))
    )
    cumulative_km = (col("log_km") - fraction_from_end * col("leg_km")).alias("log_km")
    # Sample by distance travelled to avoid oversampling stationary vessels.
    crosses_sample_boundary = floor(col("log_km") / SAMPLE_KM) > floor(
        (col("log_km") - col("leg_km")) / SAMPLE_KM
    )
    legs_to_sample = tracks.where(crosses_sample_boundary | isnull("previous"))
    samples = legs_to_sample.withColumn(
        "step", explode(sequence(lit(0), num_steps - 1))
    ).select(
        *_TRACK_KEY,
        cumulative_km,
        "fix_time",
        *interpolate(point_from_columns(), previous_point, fraction_from_end).named(),
    )
    return (
        samples.withColumn("cell", grid_cell_id(point_from_columns(), CELLS_PER_DEGREE))
        .groupBy(*_TRACK_KEY, "cell", floor(col("log_km") / VISIT_KM).alias("visit"))
        .agg(
            collect_list(struct("log_km", "fix_time", *POSITION_COLUMNS)).alias(
                "samples"
            )
        )
    )


def _precedents(gaps: DataFrame, passes: DataFrame) -> DataFrame:
    """Find each gap's best-matching passage, if any, returning its ``other`` vessel, ``start`` and ``end``.

    Gaps in the same area share the cell visits (``passes``) at their endpoints. Busy areas are hash-sharded by track.
    """
    passes = passes.dropna(subset=_TRACK_KEY)
    traffic = materialize(passes.groupBy("cell").count())
    gaps = materialize(_assign_search_areas(gaps.dropna(subset=_GAP_KEY), traffic))
    area_cells = gaps.select(
        "area", explode(concat("start_cells", "end_cells")).alias("cell")
    ).distinct()
    num_shards = ceil(
        F.sum("count").over(Window.partitionBy("area"))
        / (SEARCH_GAIN * PAIR_SHARD_ROWS)
    )
    search_cells = materialize(
        lookup_join(area_cells, traffic, ["cell"]).select(
            "area", "cell", num_shards.alias("shards")
        )
    )
    gaps_with_shards = lookup_join(gaps, search_cells.drop("cell").distinct(), ["area"])
    return _find_best_matches(
        gaps_with_shards.withColumn(
            "shard", explode(sequence(lit(0), col("shards") - 1))
        ),
        lookup_join(passes, search_cells, ["cell"]).withColumn(
            "shard", pmod(xxhash64(*_TRACK_KEY), col("shards"))
        ),
    )


def _assign_search_areas(gaps: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return each gap's endpoints, neighbouring cells, search limits and ``area``.

    The area is taken from the busier endpoint so that fewer cell visits are replicated.
    """
    for side in _SIDES:
        gaps_with_cell = gaps.withColumn(
            "cell", grid_cell_id(point_from_columns(f"{side}_"), CELLS_PER_DEGREE)
        )
        gaps = lookup_join(
            gaps_with_cell, traffic.toDF("cell", side), ["cell"], "left"
        ).fillna({side: 0})
    start_area, end_area = (
        grid_cell_id(point_from_columns(f"{side}_"), AREAS_PER_DEGREE)
        for side in _SIDES
    )
    return gaps.select(
        *_GAP_KEY,
        when(col("start") <= col("end"), end_area).otherwise(start_area).alias("area"),
        least(
            MAX_DETOUR_RATIO * col("distance_km"), MAX_SPEED_KMH * col("seconds") / HOUR
        ).alias("longest_km"),
        (MAX_ENDPOINT_ERROR_RATIO * col("distance_km")).alias("miss_km"),
        *(f"{side}_{axis}" for side in _SIDES for axis in POSITION_COLUMNS),
        *(
            _neighbour_cells(point_from_columns(f"{side}_")).alias(f"{side}_cells")
            for side in _SIDES
        ),
    )


def _neighbour_cells(position: Point) -> Column:
    offsets = (-0.5 / CELLS_PER_DEGREE, 0.5 / CELLS_PER_DEGREE)
    corners = (
        Point(position.longitude + dx, position.latitude + dy)
        for dx in offsets
        for dy in offsets
    )
    return array(*(grid_cell_id(corner, CELLS_PER_DEGREE) for corner in corners))


def _find_best_matches(gaps: DataFrame, passes: DataFrame) -> DataFrame:
    """Match gaps to passages within each ``area`` and ``shard``, then keep each gap's lowest-cost match overall."""
    sample = col("samples")[0]
    match_template = passes.select(
        lit(0.0).alias("cost"), "other", *(sample.alias(side) for side in _SIDES)
    )
    schema = StructType([*gaps.select(*_GAP_KEY).schema, *match_template.schema])
    arrow_schema = to_arrow_schema(schema)
    search_params = SearchParams(
        EARTH_RADIUS_KM, CELLS_PER_DEGREE, VISIT_KM, ENDPOINT_ERROR_WEIGHT
    )

    def search_shard(shard_gaps: pa.Table, shard_passes: pa.Table) -> pa.Table:
        return find_best_passages(shard_gaps, shard_passes, search_params).cast(
            arrow_schema
        )

    def group_by_shard(df: DataFrame) -> GroupedData:
        shard_key = shiftleft("area", 32) + col("shard")
        return df.withColumn("shard", shard_key).drop("area", "shards").groupBy("shard")

    candidates = (
        group_by_shard(gaps)
        .cogroup(group_by_shard(passes))
        .applyInArrow(search_shard, schema)
    )
    best_matches = candidates.groupBy(*_GAP_KEY).agg(
        F.min(struct(*match_template.columns)).alias("best")
    )
    return best_matches.select(*_GAP_KEY, "best.other", "best.start", "best.end")


def _impute_from_matched_track(
    classified_gaps: DataFrame, tracks: DataFrame
) -> tuple[DataFrame, Column, Point]:
    """Shift the matched passage's fixes so that its endpoints align with the gap's."""
    time_range = ("start.fix_time", "end.fix_time")
    matched_fixes = range_join(
        tracks,
        classified_gaps.where("method = 'lanes'"),
        ["other"],
        "fix_time",
        time_range,
        DAY,
    )
    fraction = (col("log_km") - col("start.log_km")) / (
        col("end.log_km") - col("start.log_km")
    )

    def shift_coordinate(axis: str) -> Column:
        start_offset, end_offset = (
            wrap_degrees(col(f"{side}_{axis}") - col(f"{side}.{axis}"))
            for side in _SIDES
        )
        return col(axis) + start_offset * (1 - fraction) + end_offset * fraction

    position = Point(
        wrap_degrees(shift_coordinate("longitude")),
        clamp(shift_coordinate("latitude"), -90.0, 90.0),
    )
    return (
        matched_fixes.where((fraction > 0) & (fraction < 1) & (col("leg_km") > 0)),
        fraction,
        position,
    )


def _impute_great_circle(classified_gaps: DataFrame) -> tuple[DataFrame, Column, Point]:
    num_steps = floor(col("distance_km") / DIRECT_STEP_KM) + 2
    gap_steps = classified_gaps.where("method = 'direct'").withColumn(
        "step", explode(sequence(lit(1), num_steps - 1))
    )
    fraction = col("step") / num_steps
    initial_bearing = bearing(point_from_columns("start_"), point_from_columns("end_"))
    return (
        gap_steps,
        fraction,
        destination_point(
            point_from_columns("start_"), initial_bearing, fraction * col("distance_km")
        ),
    )
