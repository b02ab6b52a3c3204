"""Transformations behind the live views, defined over a complete set of fixes."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from wakeline.functions.geo import map_cell, point_from_columns
from wakeline.functions.times import HOUR, MINUTE, seconds_between, time_bucket_starts
from wakeline.operators.core.ordered import collapse_runs, with_neighbours
from wakeline.operators.core.spatial import MAP_CELL_COLUMNS
from wakeline.operators.fixes import TRACK_ORDERING
from wakeline.operators.tracks import follows_within
from wakeline.schemas import POSITION_COLUMNS

WINDOW_SECONDS = HOUR
WINDOW_SLIDE_SECONDS = 15 * MINUTE
SESSION_GAP = 30 * MINUTE
SILENCE_SECONDS = HOUR
SILENCE_KNOTS = 1.0

CELL_WINDOW_KEY = ("window_start", *MAP_CELL_COLUMNS)


def assign_sliding_windows(fixes: DataFrame) -> DataFrame:
    """Explode each fix into one row per sliding window containing it, with its vessel, speed and one-degree cell."""
    epoch_seconds = unix_seconds("fix_time")
    windowed = fixes.withColumn(
        "start",
        explode(
            time_bucket_starts(
                epoch_seconds - WINDOW_SECONDS + 1, epoch_seconds, WINDOW_SLIDE_SECONDS
            )
        ),
    )
    return windowed.select(
        timestamp_seconds("start").alias("window_start"),
        *map_cell(point_from_columns()),
        "mmsi",
        "sog",
    )


def aggregate_window_traffic(windowed: DataFrame) -> DataFrame:
    """Compute the fix count, distinct vessel count and mean speed per window and cell."""
    return windowed.groupBy(*CELL_WINDOW_KEY).agg(
        count("*").alias("fixes"),
        count_distinct("mmsi").alias("vessels"),
        avg("sog").alias("mean_sog"),
    )


def sessionize(fixes: DataFrame) -> DataFrame:
    """Group each vessel's fixes into sessions of continuous reception."""
    return collapse_runs(
        fixes,
        TRACK_ORDERING,
        partial(follows_within, SESSION_GAP),
        measures={"sog": F.max},
    ).select(
        "mmsi",
        col("first.fix_time").alias("start_time"),
        col("last.fix_time").alias("end_time"),
        col("rows").alias("fixes"),
        col("sog").alias("max_sog"),
    )


def assign_session_ids(intervals: DataFrame) -> DataFrame:
    """Assign the same ``session`` ID to overlapping or nearby intervals. Only suitable for a few intervals per vessel."""
    vessel_window = Window.partitionBy("mmsi").orderBy("start_time")
    previous_max_end = F.max("end_time").over(
        vessel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "session", seconds_between(previous_max_end, "start_time") > SESSION_GAP
    )
    return flagged.withColumn("session", count_if("session").over(vessel_window))


def detect_closed_silences(fixes: DataFrame) -> DataFrame:
    """Find long reporting gaps that began while the vessel was moving and have since ended."""
    return _filter_silences(
        with_neighbours(fixes, TRACK_ORDERING),
        col("next.fix_time"),
        col("next.fix_time"),
    )


def detect_open_silences(latest_fixes: DataFrame, now: Column) -> DataFrame:
    """Find long reporting gaps that extend from a moving vessel's latest fix to ``now``."""
    return _filter_silences(latest_fixes, now, lit(None).cast("timestamp"))


def _filter_silences(
    fixes: DataFrame, gap_end: Column, resumed_at: Column
) -> DataFrame:
    exceeds_threshold = (
        unix_micros(gap_end) - unix_micros("fix_time") > SILENCE_SECONDS * 1_000_000
    )
    return fixes.filter((col("sog") >= SILENCE_KNOTS) & exceeds_threshold).select(
        "mmsi",
        col("fix_time").alias("silent_from"),
        resumed_at.alias("resumed_at"),
        *POSITION_COLUMNS,
    )
