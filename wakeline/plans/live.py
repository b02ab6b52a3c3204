"""Live tables and alerts. Each query runs a streaming job over the whole log and returns its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.inputs import Folder, Inputs
from wakeline.schemas import FIX_KEY, MOTION_COLUMNS
from wakeline.sources.scratch import scratch_path
from wakeline.streaming import feed_match, live_fixes, live_views, monitors
from wakeline.streaming.runner import AVAILABLE_NOW_TRIGGER, drain


def stream_live_fixes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Deduplicate resent and conflicting events to one valid position per vessel and second."""
    root = _run(spark, folder, live_fixes.start_live_fixes)
    return (
        live_fixes.live_fix_table(spark, root)
        .read()
        .select(*FIX_KEY, *MOTION_COLUMNS, "logged_at")
    )


def stream_latest_position(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each vessel's latest position. Late events never overwrite a newer position."""
    root = _run(spark, folder, live_fixes.start_latest_positions)
    return (
        live_fixes.latest_position_table(spark, root)
        .read()
        .select(*FIX_KEY, *MOTION_COLUMNS, "first_time")
    )


def stream_window_traffic(spark: SparkSession, folder: Folder) -> DataFrame:
    """Aggregate fixes, vessels and mean speed per one-degree cell over one-hour windows sliding by 15 minutes."""
    return _materialize_view(spark, folder, live_views.WindowTraffic)


def stream_track_sessions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Sessionize each vessel's fixes, starting a new session after a gap of over 30 minutes."""
    return _materialize_view(spark, folder, live_views.TrackSessions)


def stream_geofence_transitions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the fixes at which vessels enter and exit sea zones."""
    zones = Inputs(spark, folder).table("sea_zones")
    return _materialize_view(
        spark, folder, partial(live_views.GeofenceTransitions, zones=zones)
    )


def stream_silence_alerts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect moving vessels that stopped reporting for over an hour, with the time reporting resumed, if any."""
    return _materialize_view(spark, folder, live_views.SilenceAlerts)


def stream_proximity_alerts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect pairs of moving vessels that reported within one kilometre and two minutes of each other."""
    return _materialize_view(spark, folder, live_views.ProximityAlerts)


def stream_reject_rates(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the rejection rate per hour and reason, with an alert for a faulty producer."""
    return (
        monitors.reject_rate_table(
            spark, _run(spark, folder, monitors.start_reject_rates)
        )
        .read()
        .drop("day")
    )


def approx_heavy_senders(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate heavy hitters (MMSIs that send at least 0.25% of a day's events) in bounded memory."""
    senders = monitors.heavy_sender_table(
        spark, _run(spark, folder, monitors.start_heavy_senders)
    )
    return senders.read().select("log_day", "mmsi", "records", "day_records")


def stream_feed_log_match(spark: SparkSession, folder: Folder) -> DataFrame:
    """Match each feed report to the same vessel's log records within five seconds."""
    root = _run(
        spark,
        folder,
        partial(feed_match.start_feed_match, Inputs(spark, folder).feed_stream()),
    )
    return feed_match.feed_match_table(spark, root).read().drop("day", "hour")


def _run(
    spark: SparkSession, folder: Folder, start: Callable, root: str | None = None
) -> str:
    root = root or scratch_path(spark, "live")
    drain(
        start(
            Inputs(spark, folder).log_stream(root), root, trigger=AVAILABLE_NOW_TRIGGER
        )
    )
    return root


def _materialize_view(
    spark: SparkSession,
    folder: Folder,
    make: Callable[[SparkSession, str], live_fixes.LiveView],
) -> DataFrame:
    root = scratch_path(spark, "live")
    view = make(spark, root)
    _run(spark, folder, partial(live_fixes.start_live_fixes, views=[view]), root)
    return view.table.read().drop(*view.table.partition_by)
