"""Materialized views of the live fixes, for use with ``start_live_fixes``.

Each view recomputes and replaces only the rows that a micro-batch can affect. Late events therefore update, merge
or delete earlier rows, and the cost of a batch does not depend on the length of the history.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    every,
    explode,
    lit,
    sequence,
    when,
)

from wakeline.concurrency import run_concurrently
from wakeline.functions.times import (
    HOUR,
    floor_time,
    seconds_between,
    shift_time,
    time_bucket,
)
from wakeline.operators import live
from wakeline.operators.core.joins import range_join, lookup_join
from wakeline.operators.encounters import (
    CONTACT_SECONDS,
    CONTACT_WINDOW,
    count_close_contacts,
)
from wakeline.operators.zones import index_zones, detect_zone_transitions
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import MergeOnReadTable, PartitionedTable
from wakeline.streaming.hours import (
    VESSEL_HOUR,
    VesselHourIndex,
    hour_start,
    hourly_table,
    with_hour,
)
from wakeline.streaming.live_fixes import FixBatch, latest_position_table, merge_latest

_PERIOD_COLUMNS = ("start_time", "end_time")


class WindowTraffic:
    """Traffic per map cell over a one-hour sliding window."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = "window_start timestamp, cell_x int, cell_y int, fixes bigint, vessels bigint, mean_sog double"
        self.table = hourly_table(spark, f"{root}/window_traffic", schema)

    def build(self, fixes: DataFrame, records: DataFrame) -> None:
        """Compute all windows."""
        self.table.overwrite(
            with_hour(
                live.aggregate_window_traffic(live.assign_sliding_windows(fixes)),
                "window_start",
            )
        )

    def refresh(self, arrival: FixBatch) -> None:
        """Recompute the windows that contain a new fix."""
        # A correction may move a fix out of another cell, so recompute every cell in the window.
        window_starts = (
            live.assign_sliding_windows(arrival.fixes).select("window_start").distinct()
        )
        windows = materialize(with_hour(window_starts, "window_start"))
        fixes = arrival.stored_fixes(
            windows, "window_start", shift_time("window_start", live.WINDOW_SECONDS - 1)
        )
        window_fixes = lookup_join(
            live.assign_sliding_windows(fixes), windows, ["window_start"], "left_semi"
        )
        self.table.replace_keys(
            windows,
            with_hour(live.aggregate_window_traffic(window_fixes), "window_start"),
        )


class ProximityAlerts:
    """Pairs of moving vessels that reported in close proximity, per ten-minute window."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = "window_start timestamp, mmsi_a bigint, mmsi_b bigint, contacts bigint, min_distance_km double"
        self.table = hourly_table(spark, f"{root}/proximity_alerts", schema)

    def build(self, fixes: DataFrame, records: DataFrame) -> None:
        """Compute all windows."""
        self.table.overwrite(with_hour(count_close_contacts(fixes), "window_start"))

    def refresh(self, arrival: FixBatch) -> None:
        """Recompute the windows in which a new fix can be either the earlier or the later fix of a contact."""
        starts = array(
            *(
                floor_time(shift_time("fix_time", -lag), CONTACT_WINDOW)
                for lag in (0, CONTACT_SECONDS)
            )
        )
        window_starts = arrival.fixes.select(
            explode(starts).alias("window_start")
        ).distinct()
        windows = materialize(with_hour(window_starts, "window_start"))
        next_start = shift_time("window_start", CONTACT_WINDOW)
        input_windows = windows.select(
            explode(array("window_start", next_start)).alias("window_start")
        )
        stored = arrival.stored_fixes(windows, "window_start", next_start)
        fixes = stored.withColumn(
            "window_start", floor_time("fix_time", CONTACT_WINDOW)
        )
        contacts = count_close_contacts(
            lookup_join(fixes, input_windows, ["window_start"], "left_semi")
        )
        self.table.replace_keys(
            windows, lookup_join(contacts, windows, ["window_start"])
        )


class GeofenceTransitions:
    """Vessels entering and leaving sea zones."""

    def __init__(self, spark: SparkSession, root: str, zones: DataFrame) -> None:
        schema = "mmsi bigint, fix_time timestamp, zone_id bigint, transition string"
        self.table = hourly_table(spark, f"{root}/geofence_transitions", schema)
        self._hours = VesselHourIndex(spark, f"{root}/state/geofence_transitions")
        self._zones = index_zones(zones)

    def build(self, fixes: DataFrame, records: DataFrame) -> None:
        """Compute all transitions."""
        run_concurrently(
            self.table.spark,
            lambda: self._hours.note(fixes),
            lambda: self.table.overwrite(self._of(fixes)),
        )

    def refresh(self, arrival: FixBatch) -> None:
        """Recompute each vessel hour with a new fix, and the next hour with fixes, whose first fix depends on it."""
        self._hours.note(arrival.fixes)
        affected, fixes = _get_affected_hours_and_fixes(
            self._hours.around(arrival.fixes, step=1), arrival
        )
        self.table.replace_keys(
            affected, self._of(fixes).join(affected, VESSEL_HOUR, "left_semi")
        )

    def _of(self, fixes: DataFrame) -> DataFrame:
        return with_hour(detect_zone_transitions(fixes, self._zones), "fix_time")


class SilenceAlerts:
    """Alerts for moving vessels that stopped reporting. The table holds both closed and open alerts."""

    # Closed alerts are partitioned by the hour in which the silence began. All open alerts share this partition.
    _OPEN = ("open", "0")

    def __init__(self, spark: SparkSession, root: str) -> None:
        position_ddl = "longitude double, latitude double"
        state_dir = f"{root}/state/silence_alerts"
        schema = f"mmsi bigint, silent_from timestamp, resumed_at timestamp, {position_ddl}, day string, hour bigint"
        self.table = PartitionedTable(
            spark, f"{root}/silence_alerts", schema, ("day", "hour")
        )
        self._hours = VesselHourIndex(spark, state_dir)
        self._latest = latest_position_table(spark, state_dir)
        self._clock = MergeOnReadTable(
            spark,
            f"{state_dir}/clock",
            "now timestamp, clock int",
            ("clock",),
            _get_latest_clock_time,
        )

    def build(self, fixes: DataFrame, records: DataFrame) -> None:
        """Compute all alerts."""
        self._advance(fixes, records)
        self.table.overwrite(self._closed(fixes).unionByName(self._open()))

    def refresh(self, arrival: FixBatch) -> None:
        """Recompute the closed alerts adjacent to a new fix, and all open alerts."""
        self._advance(arrival.fixes, arrival.records)
        affected, fixes = _get_affected_hours_and_fixes(
            self._hours.around(arrival.fixes, step=-1), arrival
        )
        affected = affected.withColumn("day", col("day").cast("string"))
        self.table.replace_keys(
            affected, self._closed(fixes).join(affected, VESSEL_HOUR, "left_semi")
        )
        self.table.replace(self._open(), [self._OPEN])

    def _advance(self, fixes: DataFrame, records: DataFrame) -> None:
        """Add fixes to the state and advance the clock to the latest ``logged_at`` of any record, valid or not."""
        run_concurrently(
            self.table.spark,
            lambda: self._hours.note(fixes),
            lambda: merge_latest(self._latest, fixes),
            lambda: self._clock.append(
                _get_latest_clock_time(
                    records.selectExpr("logged_at AS now", "0 AS clock")
                )
            ),
        )

    @staticmethod
    def _closed(fixes: DataFrame) -> DataFrame:
        return with_hour(live.detect_closed_silences(fixes), "silent_from").withColumn(
            "day", col("day").cast("string")
        )

    def _open(self) -> DataFrame:
        alerts = live.detect_open_silences(
            self._latest.read(), self._clock.read().select("now").scalar()
        )
        return alerts.withColumns(
            {"day": lit(self._OPEN[0]), "hour": lit(self._OPEN[1]).cast("bigint")}
        )


class TrackSessions:
    """Each vessel's sessions of continuous reception.

    The partition key ``shelf`` combines the smallest bucket size that exceeds a session's duration with the time
    bucket of that size in which it ends. All sessions near a given time are therefore in a few partitions, whether
    they last minutes or years.
    """

    _LENGTHS = tuple(HOUR * 32**exponent for exponent in (0, 1, 2, 3, 6))

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = "mmsi bigint, start_time timestamp, end_time timestamp, fixes bigint, max_sog double, shelf string"
        self.table = PartitionedTable(
            spark, f"{root}/track_sessions", schema, ("shelf",)
        )

    def build(self, fixes: DataFrame, records: DataFrame) -> None:
        """Compute all sessions."""
        self.table.overwrite(self._shelved(live.sessionize(fixes)))

    def refresh(self, arrival: FixBatch) -> None:
        """Add new fixes to the sessions that they extend or merge, without reading those sessions' earlier fixes.

        A session is fully re-aggregated only if it gets a corrected or redelivered fix, which may already be counted.
        """
        self.table.recover()
        segments = arrival.fixes.groupBy(
            "mmsi", time_bucket("fix_time", live.SESSION_GAP).alias("spell")
        ).agg(
            F.min("fix_time").alias("start_time"),
            F.max("fix_time").alias("end_time"),
            *_fix_aggregates(),
            every("is_new").alias("is_new"),
        )
        sessionized = live.assign_session_ids(
            segments.unionByName(self._stored_near(segments), allowMissingColumns=True)
        )
        is_affected = (
            F.max("spell").over(Window.partitionBy("mmsi", "session")).isNotNull()
        )
        session_parts = materialize(
            sessionized.withColumn("touched", is_affected).filter("touched")
        )
        merged = session_parts.groupBy("mmsi", "session").agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("fixes").alias("fixes"),
            F.max("max_sog").alias("max_sog"),
            every("is_new").alias("is_new"),
        )
        to_recompute = merged.filter("NOT is_new").select("mmsi", *_PERIOD_COLUMNS)
        session_fixes = range_join(
            arrival.stored_fixes(to_recompute, *_PERIOD_COLUMNS),
            to_recompute,
            ["mmsi"],
            "fix_time",
            _PERIOD_COLUMNS,
            HOUR,
        )
        recomputed = session_fixes.groupBy("mmsi", *_PERIOD_COLUMNS).agg(
            *_fix_aggregates()
        )
        sessions = self._shelved(
            merged.filter("is_new").select(recomputed.columns).union(recomputed)
        )
        old_keys = session_parts.filter("spell IS NULL").select(
            "mmsi", "start_time", "shelf"
        )
        self.table.replace_keys(
            old_keys.union(self._shelved(merged).select(old_keys.columns)), sessions
        )

    def _shelved(self, sessions: DataFrame) -> DataFrame:
        duration = seconds_between(*_PERIOD_COLUMNS)
        candidate_keys = (
            when(
                duration < size,
                _session_partition_key(size, time_bucket("end_time", size)),
            )
            for size in self._LENGTHS
        )
        return sessions.withColumn("shelf", coalesce(*candidate_keys))

    def _stored_near(self, segments: DataFrame) -> DataFrame:
        """Read these vessels' sessions from all partitions that may hold one within the session gap of a segment."""
        size = col("length")
        earliest = shift_time("start_time", -live.SESSION_GAP)
        latest = shift_time("end_time", live.SESSION_GAP)
        partition_keys = (
            segments.withColumn("length", explode(lit(list(self._LENGTHS))))
            .withColumn(
                "period",
                explode(
                    sequence(time_bucket(earliest, size), time_bucket(latest, size) + 1)
                ),
            )
            .select(_session_partition_key(size, col("period")).alias("shelf"))
        )
        return self.table.read(self.table.partitions_of(partition_keys)).join(
            segments, "mmsi", "left_semi"
        )


def _get_affected_hours_and_fixes(
    hours: DataFrame, arrival: FixBatch
) -> tuple[DataFrame, DataFrame]:
    """Return the affected vessel hours as hourly table keys, and the stored fixes for all the given vessel hours."""
    affected = with_hour(hours.filter("affected").select(*VESSEL_HOUR), hour_start())
    return affected, arrival.stored_fixes(hours, hour_start(), hour_start()).join(
        hours, VESSEL_HOUR, "left_semi"
    )


def _get_latest_clock_time(readings: DataFrame) -> DataFrame:
    return readings.groupBy("clock").agg(F.max("now").alias("now"))


def _session_partition_key(bucket_size: Column | int, bucket: Column) -> Column:
    return concat_ws("_", lit(bucket_size), bucket)


def _fix_aggregates() -> tuple[Column, Column]:
    return count("*").alias("fixes"), F.max("sog").alias("max_sog")
