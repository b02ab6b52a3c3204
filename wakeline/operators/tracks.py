"""Derive legs, segments, stops and resampled positions from each vessel's time-ordered fixes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from wakeline.functions.geo import (
    distance_km,
    interpolate,
    point_from_columns,
    point_from_struct,
)
from wakeline.functions.logic import is_true
from wakeline.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    shift_time,
    time_bucket_starts,
    utc_day,
)
from wakeline.operators.core.ordered import (
    label_runs,
    with_bounded_lag,
    with_neighbours,
)
from wakeline.operators.fixes import TRACK_ORDERING, VESSEL_DAY
from wakeline.schemas import FIX_KEY, MOTION_COLUMNS, POSITION_COLUMNS

MAX_LEG_SECONDS = 30 * MINUTE
MAX_SPEED_KMH = 100.0
MOVING_KMH = 2.0
UNDER_WAY_KNOTS = 2.0
STILL_KNOTS = 0.5
STOP_STEP_KM = 1.0
MIN_STOP_SECONDS = 30 * MINUTE
GRID_SECONDS = 10 * MINUTE
SNAPSHOT_MAX_AGE = 6 * HOUR


def speed_kmh(before: Column, after: Column) -> Column:
    """Return the implied speed in km/h between two fix structs."""
    leg_km = distance_km(point_from_struct(before), point_from_struct(after))
    return try_divide(
        leg_km * HOUR, seconds_between(before["fix_time"], after["fix_time"])
    )


def follows_within(seconds: int, before: Column, after: Column) -> Column:
    """Check whether the fix struct ``after`` is at most ``seconds`` later than ``before``."""
    return seconds_between(before["fix_time"], after["fix_time"]) <= seconds


def is_plausible(before: Column, after: Column) -> Column:
    """Check whether the straight leg between two fix structs is within the duration and speed limits."""
    return follows_within(MAX_LEG_SECONDS, before, after) & (
        speed_kmh(before, after) <= MAX_SPEED_KMH
    )


def is_under_way(min_knots: float = UNDER_WAY_KNOTS) -> Column:
    """Check whether a fix has a speed of at least ``min_knots`` and a non-null course."""
    return (col("sog") >= min_knots) & col("cog").isNotNull()


def with_previous_fix(fixes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Add the ``previous`` fix, which may be null if it is more than ``MAX_LEG_SECONDS`` older."""
    return with_bounded_lag(
        fixes, TRACK_ORDERING, utc_day(shift_time("fix_time", MAX_LEG_SECONDS)), carry
    )


def with_legs(fixes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Add the ``previous`` and ``next`` fixes and the incoming leg's metrics, regardless of the leg's duration.

    The leg's ``seconds``, ``distance_km``, ``speed_kmh`` and ``plausible`` are null for a vessel's first fix.
    """
    return _with_leg_metrics(
        with_neighbours(fixes, TRACK_ORDERING, (*POSITION_COLUMNS, *carry))
    )


def with_plausible_legs(fixes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Add leg metrics for summing over plausible legs. Cheaper than ``with_legs``, but omits the ``next`` fix.

    If a leg is not ``plausible``, its ``seconds`` and ``distance_km`` are 0 and its other columns are undefined.
    """
    is_plausible_leg = is_true(col("plausible"))
    masked_metrics = {
        name: when(is_plausible_leg, col(name)).otherwise(0)
        for name in ("seconds", "distance_km")
    }
    return _with_leg_metrics(
        with_previous_fix(fixes, (*POSITION_COLUMNS, *carry))
    ).withColumns({**masked_metrics, "plausible": is_plausible_leg})


def track_legs(fixes: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive fixes for each vessel."""
    return (
        with_legs(fixes)
        .filter(col("previous").isNotNull())
        .select(
            "mmsi",
            col("previous.fix_time").alias("start_time"),
            col("fix_time").alias("end_time"),
            *point_from_columns("previous.").named("start_"),
            *point_from_columns().named("end_"),
            "seconds",
            "distance_km",
            "speed_kmh",
            "plausible",
        )
    )


def summarize_vessel_days(fixes: DataFrame) -> DataFrame:
    """Aggregate activity per vessel and day. Each plausible leg is attributed to the day on which it ends."""
    is_moving = col("speed_kmh") >= MOVING_KMH
    return (
        with_plausible_legs(fixes)
        .groupBy(*VESSEL_DAY)
        .agg(
            count("*").alias("fixes"),
            F.min("fix_time").alias("first_time"),
            F.max("fix_time").alias("last_time"),
            avg("sog").alias("mean_sog"),
            F.max("sog").alias("max_sog"),
            F.sum("distance_km").alias("distance_km"),
            F.sum(when(is_moving, col("seconds")).otherwise(0)).alias("moving_seconds"),
        )
    )


def with_segments(fixes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Label each fix with its ``segment_no`` and the ``first`` and ``previous`` fixes in that segment.

    The position and ``carry`` columns are retained. A segment is a continuous track that ends at a reporting
    gap or an implausible position jump.
    """
    return label_runs(
        fixes, TRACK_ORDERING, is_plausible, (*POSITION_COLUMNS, *carry)
    ).withColumnRenamed("run_no", "segment_no")


def track_segments(fixes: DataFrame) -> DataFrame:
    """Return one row per segment with the distance travelled and the straight-line distance from start to end."""
    end_position = struct(
        *(max_by(axis, "fix_time").alias(axis) for axis in POSITION_COLUMNS)
    )
    segments = (
        with_segments(fixes)
        .groupBy(
            "mmsi",
            "segment_no",
            col("first.fix_time").alias("start_time"),
            *point_from_columns("first.").named(),
        )
        .agg(
            F.max("fix_time").alias("end_time"),
            count("*").alias("fixes"),
            coalesce(
                F.sum(
                    distance_km(point_from_columns("previous."), point_from_columns())
                ),
                lit(0.0),
            ).alias("distance_km"),
            end_position.alias("end"),
        )
    )
    return segments.withColumn(
        "straight_km", distance_km(point_from_columns(), point_from_columns("end."))
    ).drop(*POSITION_COLUMNS, "end")


def vessel_stops(fixes: DataFrame) -> DataFrame:
    """Return the location and time range of each stop. Fixes with a null speed are ignored and do not end a stop."""

    def is_same_stop(before: Column, after: Column) -> Column:
        both_stationary = (before["sog"] < STILL_KNOTS) & (after["sog"] < STILL_KNOTS)
        is_nearby = (
            distance_km(point_from_struct(before), point_from_struct(after))
            <= STOP_STEP_KM
        )
        return (
            both_stationary & follows_within(MAX_LEG_SECONDS, before, after) & is_nearby
        )

    return (
        label_runs(
            fixes.filter(col("sog").isNotNull()),
            TRACK_ORDERING,
            is_same_stop,
            (*POSITION_COLUMNS, "sog"),
        )
        .filter(col("sog") < STILL_KNOTS)
        .withColumn(
            "drift_km", distance_km(point_from_columns("first."), point_from_columns())
        )
        .groupBy(
            "mmsi",
            col("first.fix_time").alias("start_time"),
            *point_from_columns("first.").named(),
        )
        .agg(
            F.max("fix_time").alias("end_time"),
            count("*").alias("fixes"),
            F.max("drift_km").alias("drift_km"),
        )
        .filter(seconds_between("start_time", "end_time") >= MIN_STOP_SECONDS)
        .select(
            "mmsi", "start_time", "end_time", "fixes", *POSITION_COLUMNS, "drift_km"
        )
    )


def resample(fixes: DataFrame, every_seconds: int = GRID_SECONDS) -> DataFrame:
    """Return each vessel's position at every ``grid_time`` that falls on a fix or within a plausible leg."""
    fix_epoch = unix_seconds("fix_time")
    previous_epoch = unix_seconds("previous.fix_time")
    start_epoch = when(col("plausible"), previous_epoch + 1).otherwise(fix_epoch)
    samples = with_plausible_legs(fixes).withColumn(
        "mark", explode(time_bucket_starts(start_epoch, fix_epoch, every_seconds))
    )
    is_interpolated = col("mark") < fix_epoch
    interpolated_point = interpolate(
        point_from_columns("previous."),
        point_from_columns(),
        (col("mark") - previous_epoch) / col("seconds"),
    )
    return samples.select(
        "mmsi",
        timestamp_seconds("mark").alias("grid_time"),
        *(
            when(is_interpolated, value).otherwise(col(axis)).alias(axis)
            for axis, value in interpolated_point._asdict().items()
        ),
        is_interpolated.alias("interpolated"),
    )


def get_latest_per_interval(fixes: DataFrame, every_seconds: int) -> DataFrame:
    """Return the latest fix per vessel and interval. ``mark`` is the inclusive end, a multiple of ``every_seconds``."""
    interval_end = ceil(unix_seconds("fix_time") / every_seconds) * every_seconds
    latest_values = (
        max_by(name, "fix_time").alias(name)
        for name in ("fix_time", "fix_day", *MOTION_COLUMNS)
    )
    return fixes.groupBy("mmsi", interval_end.alias("mark")).agg(*latest_values)


def build_fleet_snapshots(
    fixes: DataFrame, max_age_seconds: int = SNAPSHOT_MAX_AGE
) -> DataFrame:
    """Build hourly snapshots of each vessel's latest fix, provided it is less than ``max_age_seconds`` old."""
    fix_epoch = unix_seconds("fix_time")
    valid_until = least(fix_epoch + max_age_seconds, unix_seconds("next.fix_time")) - 1
    return (
        with_neighbours(get_latest_per_interval(fixes, HOUR), TRACK_ORDERING)
        .withColumn("hour", explode(time_bucket_starts(fix_epoch, valid_until, HOUR)))
        .select(
            timestamp_seconds("hour").alias("snapshot_time"),
            *FIX_KEY,
            *MOTION_COLUMNS,
            (col("hour") - fix_epoch).alias("age_seconds"),
        )
    )


def _with_leg_metrics(fixes_with_previous: DataFrame) -> DataFrame:
    return (
        fixes_with_previous.withColumn(
            "seconds", seconds_between("previous.fix_time", "fix_time")
        )
        .withColumn(
            "distance_km",
            distance_km(point_from_columns("previous."), point_from_columns()),
        )
        .withColumn("speed_kmh", col("distance_km") * HOUR / col("seconds"))
        .withColumn(
            "plausible",
            (col("seconds") <= MAX_LEG_SECONDS) & (col("speed_kmh") <= MAX_SPEED_KMH),
        )
    )
