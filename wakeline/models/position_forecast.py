"""Forecast a moving vessel's position about 30 minutes ahead.

The forecast is dead reckoning plus learned along-track and cross-track corrections, expressed as fractions of the
dead-reckoning distance. One correction table is keyed by speed and turn. A second, fitted to the residuals of the
first, is keyed by location and direction to capture bends in shipping lanes and slowdowns near ports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    atan2,
    coalesce,
    col,
    cos,
    count,
    count_if,
    degrees,
    desc,
    explode,
    floor,
    hypot,
    lag,
    last,
    lit,
    log,
    log2,
    posexplode,
    radians,
    sin,
    struct,
    unix_seconds,
    when,
)

from wakeline.functions.ais import course_sector
from wakeline.functions.geo import (
    KMH_PER_KNOT,
    angle_between,
    bearing,
    distance_km,
    map_cell,
    point_from_columns,
    destination_point,
)
from wakeline.functions.times import HOUR, MINUTE, seconds_between, shift_time, utc_day
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.fixes import TRACK_ORDERING, VESSEL_DAY
from wakeline.operators.tracks import MAX_LEG_SECONDS, is_plausible, is_under_way
from wakeline.schemas import FIX_KEY, MOTION_COLUMNS
from wakeline.sources.tables import read_table, write_table

HORIZON_SECONDS = 30 * MINUTE

_CORRECTION_TABLE_KEYS = {
    "by_movement": ("speed_band", "turn_band"),
    "by_place": ("cell_x", "cell_y", "sector", "is_slow"),
}
_AXES = ("along", "across")
# Shrink each correction as if this many additional samples had zero error.
_PRIOR_SAMPLE_COUNT = 8


def build_forecast_samples(fixes: DataFrame) -> DataFrame:
    """Pair each under-way fix with its target: the first fix in the same segment at least 30 minutes later."""
    # A sample needs the previous fix and up to an hour of later fixes. Replicate that overlap from adjacent
    # days so that every lookup stays within one day's window partition.
    lookahead_seconds = HORIZON_SECONDS + MAX_LEG_SECONDS
    days = array_distinct(
        array(
            *(
                utc_day(shift_time("fix_time", offset))
                for offset in (-lookahead_seconds, MAX_LEG_SECONDS)
            )
        )
    )
    current_fix = struct("fix_time", *MOTION_COLUMNS)
    day_window = TRACK_ORDERING.in_block()
    segmented = (
        fixes.select(*FIX_KEY, *MOTION_COLUMNS, explode(days).alias("fix_day"))
        .withColumn("previous", lag(current_fix).over(day_window))
        .withColumn(
            "piece",
            count_if(~is_plausible(col("previous"), current_fix)).over(day_window),
        )
    )
    # Forward as-of join: emit each fix as a target at its own time and, if eligible, as a sample at its forecast
    # time. In descending time order, the last target seen is the earliest one at or after the forecast time.
    epoch_seconds = unix_seconds("fix_time")
    is_sample = is_under_way() & (utc_day("fix_time") == col("fix_day"))
    event_times = when(
        is_sample, array(epoch_seconds, epoch_seconds + HORIZON_SECONDS)
    ).otherwise(array(epoch_seconds))
    descending_window = Window.partitionBy(*VESSEL_DAY, "piece").orderBy(
        desc("second"), "is_case"
    )
    candidate_target = when(
        col("is_case") == 0,
        struct(
            col("fix_time").alias("target_time"), *point_from_columns().named("target_")
        ),
    )
    return (
        segmented.withColumn("turn", angle_between(col("cog"), col("previous.cog")))
        .select("*", posexplode(event_times).alias("is_case", "second"))
        .withColumn(
            "target",
            last(candidate_target, True).over(
                descending_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("is_case = 1 AND target IS NOT NULL")
        .select(*FIX_KEY, *MOTION_COLUMNS, "turn", "target.*")
    )


def train(cases: DataFrame, folder: str) -> None:
    """Fit both correction tables by least squares and save them. ``cases`` is scanned once per table."""
    distance_ratio = distance_km(
        point_from_columns(), point_from_columns("target_")
    ) / col("reckoned_km")
    bearing_error = radians(
        bearing(point_from_columns(), point_from_columns("target_")) - col("cog")
    )
    residuals = _with_features(cases).withColumns(
        {
            "along": distance_ratio * cos(bearing_error) - 1,
            "across": distance_ratio * sin(bearing_error),
        }
    )
    weight = col("reckoned_km") * col("reckoned_km")
    shrinkage_factor = count("*") / (count("*") + _PRIOR_SAMPLE_COUNT)
    for name, keys in _CORRECTION_TABLE_KEYS.items():
        corrections = (
            (shrinkage_factor * F.sum(col(axis) * weight) / F.sum(weight)).alias(
                f"{axis}_fit"
            )
            for axis in _AXES
        )
        table = write_table(
            residuals.groupBy(*keys).agg(*corrections), f"{folder}/{name}"
        )
        residuals = _apply_correction(residuals, table, keys, sign=-1)


def predict(cases: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_longitude`` and ``predicted_latitude`` for ``target_time``. No target position is read."""
    df = _with_features(cases).withColumns({"along": lit(1.0), "across": lit(0.0)})
    for name, keys in _CORRECTION_TABLE_KEYS.items():
        df = _apply_correction(
            df, read_table(cases.sparkSession, f"{folder}/{name}"), keys, sign=1
        )
    course = col("cog") + degrees(atan2("across", "along"))
    corrected = df.withColumns(
        {"course": course, "km": hypot(*_AXES) * col("reckoned_km")}
    )
    return corrected.select(
        *cases.columns,
        *destination_point(point_from_columns(), col("course"), col("km")).named(
            "predicted_"
        ),
    )


def _with_features(cases: DataFrame) -> DataFrame:
    return cases.select(
        "*",
        (
            col("sog")
            * KMH_PER_KNOT
            * seconds_between("fix_time", "target_time")
            / HOUR
        ).alias("reckoned_km"),
        floor(log2("sog") * 2).alias("speed_band"),
        coalesce(floor(log(4.0, col("turn") + 1)), lit(-1)).alias("turn_band"),
        *map_cell(point_from_columns(), 8),
        course_sector(col("cog")).alias("sector"),
        (col("sog") < 5).alias("is_slow"),
    )


def _apply_correction(
    df: DataFrame, table: DataFrame, join_keys: tuple[str, ...], sign: int
) -> DataFrame:
    corrected_columns = {
        axis: col(axis) + sign * coalesce(f"{axis}_fit", lit(0.0)) for axis in _AXES
    }
    return (
        lookup_join(df, table, join_keys, "left")
        .withColumns(corrected_columns)
        .select(*df.columns)
    )
