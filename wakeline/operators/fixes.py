"""Build fixes (one valid position per vessel and second) from history, the live log, or both.

Each fix has its UTC day in ``fix_day``. This column partitions the stored tables and bounds every window's size:
an MMSI has at most 86,400 fixes per day, even if multiple transmitters share it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from wakeline.functions.ais import NOT_AVAILABLE, null_if_unavailable
from wakeline.functions.geo import distance_km, is_valid_position, point_from_columns
from wakeline.functions.times import utc_day
from wakeline.operators.cleaning import parse_report_times
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.ordered import Ordering
from wakeline.schemas import (
    FIX_KEY,
    MEASURE_COLUMNS,
    MOTION_COLUMNS,
    ORIGIN_COLUMNS,
    POSITION_COLUMNS,
)
from wakeline.sources.scratch import materialize

TRACK_ORDERING = Ordering(("mmsi",), "fix_time", "fix_day")
VESSEL_DAY = ("mmsi", "fix_day")
ARRIVAL_ORDER_COLUMNS = ("logged_at", *ORIGIN_COLUMNS)
POSITION_TOLERANCE_KM = 0.01


def get_valid_positions(cleaned: DataFrame) -> DataFrame:
    """Keep cleaned rows with a parseable ``fix_time`` and an in-range position, setting unavailable values to null."""
    timestamped = parse_report_times(cleaned).withColumnRenamed(
        "report_time", "fix_time"
    )
    return timestamped.filter(is_valid_position(point_from_columns())).withColumns(
        {name: null_if_unavailable(name) for name in NOT_AVAILABLE}
    )


def deduplicate_per_second(
    positions: DataFrame, agg_expr: Column, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by vessel and second, keeping ``columns`` from the struct selected by ``agg_expr``."""
    # This aggregation sorts by its keys. Reports arrive roughly in time order, so putting time first keeps it cheap.
    deduplicated = positions.groupBy("fix_time", "mmsi").agg(agg_expr.alias("winner"))
    return deduplicated.select(
        *FIX_KEY,
        *(f"winner.{name}" for name in columns),
        utc_day("fix_time").alias("fix_day"),
    )


def deduplicate_by_min_position(positions: DataFrame) -> DataFrame:
    """Keep the minimum position per vessel and second, so the result is independent of row order and batching."""
    # Structs sort nulls first, so replace them with the "not available" sentinel, which sorts after all valid values.
    nulls_last = (
        coalesce(name, lit(sentinel)).alias(name)
        for name, sentinel in NOT_AVAILABLE.items()
    )
    fixes = deduplicate_per_second(
        positions, F.min(struct("latitude", "longitude", *nulls_last)), MEASURE_COLUMNS
    )
    return fixes.withColumns(
        {name: null_if_unavailable(name) for name in NOT_AVAILABLE}
    )


def track_fixes(cleaned: DataFrame) -> DataFrame:
    """Extract deduplicated fixes from cleaned history."""
    return deduplicate_by_min_position(get_valid_positions(cleaned))


def extract_live_positions(events: DataFrame) -> DataFrame:
    """Extract in-range positions and their ``fix_time`` from valid events, setting unavailable values to null."""
    fix_time = col("base_date_time").alias("fix_time")
    valid_positions = events.filter(is_valid_position(point_from_columns()))
    return valid_positions.select(
        "mmsi",
        fix_time,
        *POSITION_COLUMNS,
        null_if_unavailable("sog"),
        null_if_unavailable("cog"),
        *ARRIVAL_ORDER_COLUMNS,
    )


def live_fixes(events: DataFrame) -> DataFrame:
    """Extract fixes from valid events, keeping the first logged of any duplicate or conflicting events."""
    return deduplicate_per_second(
        extract_live_positions(events),
        F.min(struct(*ARRIVAL_ORDER_COLUMNS, *MOTION_COLUMNS)),
        (*MOTION_COLUMNS, *ARRIVAL_ORDER_COLUMNS),
    )


def tag_source(fixes: DataFrame, source: str) -> DataFrame:
    """Tag fixes as ``history`` or ``live`` and project them to the unified table's schema."""
    heading = col("heading") if source == "history" else lit(None).cast("double")
    return fixes.select(
        *FIX_KEY,
        *MOTION_COLUMNS,
        heading.alias("heading"),
        lit(source).alias("source"),
        "fix_day",
    )


def unify(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert tagged fixes. History takes precedence over live; within a source, incoming values replace stored ones."""
    old, new = col("old"), col("new")
    preferred = when(
        new.isNull() | ((new["source"] == "live") & (old["source"] != "live")), old
    ).otherwise(new)
    source = when(old["source"] != new["source"], "both").otherwise(preferred["source"])
    return _join_on_fix_key(
        (*MEASURE_COLUMNS, "source"), old=stored, new=incoming
    ).select(
        *FIX_KEY,
        *(preferred[name].alias(name) for name in MEASURE_COLUMNS),
        source.alias("source"),
        "fix_day",
    )


def reconcile(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compare the coverage and positions of history and live fixes per vessel and day, for days present in both."""
    vessel_days = materialize(
        _join_on_fix_key(POSITION_COLUMNS, history=history, live=live)
        .withColumn(
            "shift_km",
            distance_km(point_from_columns("history."), point_from_columns("live.")),
        )
        .groupBy("fix_day", "mmsi")
        .agg(
            count("shift_km").alias("matched"),
            count_if(col("live").isNull()).alias("history_only"),
            count_if(col("history").isNull()).alias("live_only"),
            count_if(col("shift_km") > POSITION_TOLERANCE_KM).alias("moved"),
            F.max("shift_km").alias("max_shift_km"),
        )
    )
    source_counts = (
        F.sum(col("matched") + col(name)) for name in ("history_only", "live_only")
    )
    shared_days = (
        vessel_days.groupBy("fix_day")
        .agg(least(*source_counts).alias("fixes"))
        .filter(col("fixes") > 0)
    )
    return lookup_join(vessel_days, shared_days, ["fix_day"], "left_semi")


def _join_on_fix_key(columns: Sequence[str], **fixes_by_alias: DataFrame) -> DataFrame:
    """Full outer join two sets of fixes on vessel and second, with a nullable struct of ``columns`` per side."""
    left, right = (
        fixes.select(*FIX_KEY, struct(*columns).alias(name))
        for name, fixes in fixes_by_alias.items()
    )
    # Match the key order of deduplicate_per_second so that its output can be joined without another shuffle.
    return left.join(right, ["fix_time", "mmsi"], "full").withColumn(
        "fix_day", utc_day("fix_time")
    )
