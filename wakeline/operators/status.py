"""Compare the manually entered AIS navigational status with each vessel's position and movement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, nullif

from wakeline.functions.ais import in_range
from wakeline.functions.times import HOUR, utc_day
from wakeline.operators.cleaning import parse_report_times
from wakeline.operators.tracks import STILL_KNOTS, UNDER_WAY_KNOTS, with_plausible_legs
from wakeline.operators.zones import join_zones
from wakeline.schemas import FIX_KEY, POSITION_COLUMNS

# AIS navigational status codes.
UNDER_WAY = "0"
ANCHORED = "1"
MOORED = "5"
FISHING = "7"


def detect_status_conflicts(clean_reports: DataFrame) -> DataFrame:
    """Return vessel days with reports of moving while anchored or moored, or being stationary while under way.

    A day is flagged as ``stuck`` if it has both moving and stationary reports but the status never changes.
    """
    status, sog = col("status"), col("sog")
    is_moving = sog >= UNDER_WAY_KNOTS
    is_stationary = sog < STILL_KNOTS
    return (
        parse_report_times(
            clean_reports.filter(
                status.isin(UNDER_WAY, ANCHORED, MOORED) & in_range("sog")
            )
        )
        .groupBy("mmsi", utc_day("report_time").alias("report_day"))
        .agg(
            count("*").alias("reports"),
            count_if(is_moving & (status != UNDER_WAY)).alias("moving_at_rest"),
            count_if(is_stationary & (status == UNDER_WAY)).alias("still_under_way"),
            (
                _is_constant(status.cast("int"))
                & bool_or(is_moving)
                & bool_or(is_stationary)
            ).alias("stuck"),
        )
        .filter("moving_at_rest + still_under_way > 0")
    )


def get_fishing_declarations(clean_reports: DataFrame) -> DataFrame:
    """Flag whether any report ``declared`` fishing, per vessel and second. The flag is null if none has a status."""
    reports_by_second = parse_report_times(clean_reports).groupBy(
        "mmsi", col("report_time").alias("fix_time")
    )
    return reports_by_second.agg(
        bool_or(nullif(col("status"), lit("")) == FISHING).alias("declared")
    )


def compute_zone_fishing_effort(
    fixes: DataFrame, fishing_keys: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute fishing effort per zone, vessel and day. Each fix adds the duration of its incoming plausible leg.

    ``fishing_keys`` identifies the fixes that count as fishing, whether declared or predicted by a model.
    """
    fix_durations = with_plausible_legs(fixes).select(
        *FIX_KEY, "fix_day", *POSITION_COLUMNS, "seconds"
    )
    return (
        join_zones(fix_durations, zones)
        .join(fishing_keys, list(FIX_KEY), "left_semi")
        .groupBy("zone_id", "mmsi", "fix_day")
        .agg(
            count("*").alias("fixes"),
            F.min("fix_time").alias("first_time"),
            F.max("fix_time").alias("last_time"),
            (F.sum("seconds") / HOUR).alias("fishing_hours"),
        )
    )


def _is_constant(value: Column) -> Column:
    return F.min(value) == F.max(value)
