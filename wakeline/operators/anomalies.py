"""Anomaly detection on fixes: position spikes, shared MMSIs, sensor faults, reporting gaps and coverage drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_distinct,
    count_if,
    date_add,
    degrees,
    explode,
    get,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    radians,
    sequence,
    sin,
    sort_array,
    struct,
    when,
)

from wakeline.functions.geo import (
    KMH_PER_KNOT,
    angle_between,
    bearing,
    map_cell,
    point_from_columns,
)
from wakeline.functions.times import HOUR, time_bucket
from wakeline.operators.core.spatial import MAP_CELL_COLUMNS
from wakeline.operators.fixes import VESSEL_DAY
from wakeline.operators.tracks import (
    MAX_SPEED_KMH,
    speed_kmh,
    with_legs,
    with_plausible_legs,
)
from wakeline.schemas import FIX_KEY, POSITION_COLUMNS
from wakeline.sources.scratch import materialize

JUMP_KM = 50.0
MIN_JUMPS = 10

SENSOR_LEG_KM = 0.2
STRAIGHT_DEGREES = 20.0
MIN_SENSOR_LEGS = 20
MAX_SPEED_ERROR = 0.2
MAX_OFFSET_DEGREES = 15.0

GAP_SECONDS = 2 * HOUR
GAP_KNOTS = 1.0

BASELINE_DAYS = 5
MIN_BASELINE = 20
COVERAGE_DROP_RATIO = 0.25


def detect_position_spikes(fixes: DataFrame) -> DataFrame:
    """Return fixes with implausible inbound and outbound speeds, where skipping the fix gives a plausible speed."""
    current_fix = struct("fix_time", *POSITION_COLUMNS)
    return (
        with_legs(fixes)
        .filter(col("speed_kmh") > MAX_SPEED_KMH)
        .filter(speed_kmh(col("previous"), col("next")) <= MAX_SPEED_KMH)
        .select(
            *FIX_KEY,
            *POSITION_COLUMNS,
            col("speed_kmh").alias("speed_in_kmh"),
            speed_kmh(current_fix, col("next")).alias("speed_out_kmh"),
        )
        .filter(col("speed_out_kmh") > MAX_SPEED_KMH)
    )


def detect_shared_identities(fixes: DataFrame, min_jumps: int = MIN_JUMPS) -> DataFrame:
    """Return vessel-days with repeated long-distance jumps, which suggest that several transmitters share an MMSI."""
    is_jump = (col("distance_km") > JUMP_KM) & (col("speed_kmh") > MAX_SPEED_KMH)
    return (
        with_legs(fixes)
        .groupBy(*VESSEL_DAY)
        .agg(
            count("seconds").alias("legs"),
            count_if(is_jump).alias("jumps"),
            F.max(when(is_jump, col("distance_km"))).alias("max_jump_km"),
            count_distinct(
                when(is_jump, struct(*map_cell(point_from_columns())))
            ).alias("cells"),
        )
        .filter(col("jumps") >= min_jumps)
    )


def check_sensor_consistency(fixes: DataFrame) -> DataFrame:
    """Compare each vessel's reported speed, course and heading with the values derived from its positions.

    Only straight legs that are long enough to give a reliable bearing are used.
    """
    legs = (
        with_plausible_legs(fixes, ["sog", "cog"])
        .filter(
            (col("distance_km") >= SENSOR_LEG_KM)
            & (col("sog") + col("previous.sog")).isNotNull()
        )
        .filter(angle_between(col("previous.cog"), col("cog")) <= STRAIGHT_DEGREES)
        .withColumn(
            "made_good", bearing(point_from_columns("previous."), point_from_columns())
        )
    )
    reported_km = (
        (col("sog") + col("previous.sog")) / 2 * KMH_PER_KNOT * col("seconds") / HOUR
    )

    def mean_offset(direction_col: str) -> Column:
        """Return the mean offset from the course made good, as a circular mean so -179 and 179 do not cancel."""
        angle = radians(col(direction_col) - col("made_good"))
        return degrees(atan2(F.sum(sin(angle)), F.sum(cos(angle))))

    sensor_stats = legs.groupBy("mmsi").agg(
        count("*").alias("legs"),
        (F.sum(reported_km) / F.sum("distance_km")).alias("speed_ratio"),
        mean_offset("cog").alias("course_offset"),
        mean_offset("heading").alias("heading_offset"),
    )
    is_misaligned = (
        greatest(F.abs("course_offset"), F.abs("heading_offset")) > MAX_OFFSET_DEGREES
    )
    is_faulty = is_misaligned | (F.abs(col("speed_ratio") - 1) > MAX_SPEED_ERROR)
    return sensor_stats.withColumn(
        "suspect", (col("legs") >= MIN_SENSOR_LEGS) & is_faulty
    )


def find_gaps_under_way(
    fixes: DataFrame, threshold_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Return reporting gaps longer than ``threshold_seconds`` that start while the vessel is moving."""
    return (
        with_legs(_get_period_boundary_fixes(fixes, max(threshold_seconds, 1)), ["sog"])
        .filter(
            (col("seconds") > threshold_seconds) & (col("previous.sog") >= GAP_KNOTS)
        )
        .select(
            "mmsi",
            col("previous.fix_time").alias("start_time"),
            col("fix_time").alias("end_time"),
            *point_from_columns("previous.").named("start_"),
            *point_from_columns().named("end_"),
            "seconds",
            "distance_km",
        )
    )


def _get_period_boundary_fixes(fixes: DataFrame, seconds: int) -> DataFrame:
    """Return each vessel's first and last fix per period of ``seconds``. Longer gaps can only start or end at these."""
    fields = ("fix_time", *POSITION_COLUMNS, "sog")
    first, last = (
        struct(*(agg_func(name, "fix_time").alias(name) for name in fields))
        for agg_func in (min_by, max_by)
    )
    boundary_fixes = when(count("*") > 1, array(first, last)).otherwise(array(first))
    periods = fixes.groupBy(*VESSEL_DAY, time_bucket("fix_time", seconds)).agg(
        boundary_fixes.alias("ends")
    )
    return periods.select(*VESSEL_DAY, inline("ends"))


def reporting_gaps(fixes: DataFrame) -> DataFrame:
    """Return gaps that start under way, with ``others_heard``, the vessel count in that cell in the following hour.

    A positive count means the vessel stopped transmitting; zero may indicate a reception outage.
    """
    gaps = find_gaps_under_way(fixes).drop("end_longitude", "end_latitude")
    vessel_counts = fixes.groupBy(
        *map_cell(point_from_columns()), time_bucket("fix_time", HOUR).alias("hour")
    ).agg(count_distinct("mmsi").alias("others_heard"))
    keyed_gaps = gaps.select(
        "*",
        *map_cell(point_from_columns("start_")),
        (time_bucket("start_time", HOUR) + 1).alias("hour"),
    )
    return keyed_gaps.join(vessel_counts, [*MAP_CELL_COLUMNS, "hour"], "left").select(
        *gaps.columns, coalesce("others_heard", lit(0)).alias("others_heard")
    )


def detect_coverage_drops(fixes: DataFrame) -> DataFrame:
    """Return the five-degree cells and days whose fix count is far below the median of the preceding days."""
    daily_counts = materialize(
        fixes.groupBy(*map_cell(point_from_columns(), degrees=5), "fix_day").count()
    )
    # Replicate each count to the days whose baseline includes it. This also creates rows for days with no fixes.
    replicated_counts = daily_counts.withColumn(
        "age", explode(sequence(lit(0), lit(BASELINE_DAYS)))
    )
    prior_counts = sort_array(
        collect_list(when(col("age") > 0, col("count"))), asc=False
    )
    return (
        replicated_counts.groupBy(
            *MAP_CELL_COLUMNS, date_add("fix_day", "age").alias("fix_day")
        )
        .agg(
            F.sum(when(col("age") == 0, col("count")).otherwise(0)).alias("fixes"),
            get(prior_counts, BASELINE_DAYS // 2).alias("baseline"),
        )
        .filter(
            (col("baseline") >= MIN_BASELINE)
            & (col("fixes") < col("baseline") * COVERAGE_DROP_RATIO)
        )
        .filter(col("fix_day") <= daily_counts.agg(F.max("fix_day")).scalar())
    )
