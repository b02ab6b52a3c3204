"""Vessel track queries: position fixes, the legs between them, and anomaly detection."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import exports
from wakeline.jobs.fix_tables import build_fix_table, merge_positions
from wakeline.operators import anomalies, shapes, tracks, transmitters
from wakeline.operators.fixes import live_fixes, reconcile
from wakeline.plans.inputs import Folder, Inputs
from wakeline.sources.scratch import scratch_path


def track_fixes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return one valid, typed position per vessel and second, as written by ``build_fix_table``."""
    return build_fix_table(
        Inputs(spark, folder).clean(), scratch_path(spark, "fixes")
    ).drop("fix_day")


def unified_positions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the deduplicated union of historical and live fixes, as written by ``merge_positions``."""
    inputs = Inputs(spark, folder)
    output_path = scratch_path(spark, "unified")
    return merge_positions(
        spark, output_path, inputs.fixes(), live_fixes(inputs.valid_events())
    ).drop("fix_day")


def history_live_reconciliation(spark: SparkSession, folder: Folder) -> DataFrame:
    """Reconcile the archive with the live log, reporting coverage and agreement per vessel and day."""
    inputs = Inputs(spark, folder)
    return reconcile(inputs.fixes(), live_fixes(inputs.valid_events()))


def track_legs(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the distance, duration and implied speed between each vessel's consecutive fixes."""
    return tracks.track_legs(Inputs(spark, folder).fixes())


def vessel_daily_summary(spark: SparkSession, folder: Folder) -> DataFrame:
    """Summarize fixes, speeds, distance sailed and time moving per vessel and day."""
    return tracks.summarize_vessel_days(Inputs(spark, folder).fixes())


def track_segments(spark: SparkSession, folder: Folder) -> DataFrame:
    """Split each vessel's track into continuous segments at reporting gaps and implausible position jumps."""
    return tracks.track_segments(Inputs(spark, folder).fixes())


def vessel_stops(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the location and duration of vessel stops, in port or at sea."""
    return tracks.vessel_stops(Inputs(spark, folder).fixes())


def track_resample(spark: SparkSession, folder: Folder) -> DataFrame:
    """Resample all tracks to aligned ten-minute intervals."""
    return tracks.resample(Inputs(spark, folder).fixes())


def fleet_snapshots(spark: SparkSession, folder: Folder) -> DataFrame:
    """Build a fleet snapshot on every hour, with each vessel's last known position and the age of that position."""
    return tracks.build_fleet_snapshots(Inputs(spark, folder).fixes())


def track_simplify(spark: SparkSession, folder: Folder) -> DataFrame:
    """Simplify tracks to the fixes needed to reconstruct all others within a 100-metre tolerance."""
    return shapes.simplify_tracks(Inputs(spark, folder).fixes())


def track_line_export(spark: SparkSession, folder: Folder) -> DataFrame:
    """Export continuous tracks as GeoJSON with ``export_track_lines`` and read the files back."""
    output_path = scratch_path(spark, "geojson")
    exports.export_track_lines(Inputs(spark, folder).fixes(), output_path)
    return exports.read_track_lines(spark, output_path)


def area_time_extract(
    spark: SparkSession,
    folder: Folder,
    first_day: datetime.date = datetime.date(2024, 1, 1),
    last_day: datetime.date = datetime.date(2024, 1, 3),
) -> DataFrame:
    """Export the date range's fixes in each subscriber's areas with ``export_extracts`` and read the files back."""
    inputs = Inputs(spark, folder)
    output_path = scratch_path(spark, "extracts")
    fixes = inputs.fixes_between(first_day, last_day)
    exports.export_extracts(
        fixes, inputs.table("subscription_boxes"), first_day, last_day, output_path
    )
    return exports.read_extracts(spark, output_path)


def position_spikes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect isolated position outliers in otherwise plausible tracks."""
    return anomalies.detect_position_spikes(Inputs(spark, folder).fixes())


def shared_identity_detection(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect MMSIs shared by multiple distant transmitters, per day."""
    return anomalies.detect_shared_identities(Inputs(spark, folder).fixes())


def shared_identity_split(spark: SparkSession, folder: Folder) -> DataFrame:
    """Assign each position reported under a shared MMSI to one of the physical transmitters."""
    return transmitters.split_shared_ids(Inputs(spark, folder).clean())


def sensor_checks(spark: SparkSession, folder: Folder) -> DataFrame:
    """Check each vessel's reported speed, course and heading against its positions to find faulty sensors."""
    return anomalies.check_sensor_consistency(Inputs(spark, folder).fixes())


def reporting_gaps(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect reporting gaps for vessels under way, and whether reports from nearby vessels were still received."""
    return anomalies.reporting_gaps(Inputs(spark, folder).stored_fixes())


def coverage_drops(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect the areas and days with a sharp drop in reception coverage."""
    return anomalies.detect_coverage_drops(Inputs(spark, folder).fixes())
