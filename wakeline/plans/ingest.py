"""Live event ingestion from the feed to the log and from the log to the lake, with checks on both stages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wakeline.operators import feed, log_health
from wakeline.operators.boxes import BoundingBox, route_to_subscribers
from wakeline.operators.events import (
    Mode,
    get_latest_events,
    parse_published_events,
    register_view,
)
from wakeline.operators.vessels import vessel_registry
from wakeline.plans.inputs import Folder, Inputs
from wakeline.schemas import ORIGIN_COLUMNS
from wakeline.sources.files import make_folder
from wakeline.sources.scratch import materialize, scratch_path
from wakeline.sources.topics import FolderTopic, Topic
from wakeline.streaming.ingest import (
    EventLake,
    start_enrichment,
    start_ingest,
    start_recovery,
)
from wakeline.streaming.publish import (
    backfill,
    skipped_messages_table,
    start_feed_publisher,
)
from wakeline.streaming.runner import AVAILABLE_NOW_TRIGGER, drain

# Bounding box of the live feed subscription.
SUBSCRIBED_AREA = BoundingBox(
    min_latitude=-10, max_latitude=60, min_longitude=-30, max_longitude=60
)


def stream_ingest(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the events that ``start_ingest`` accepts in lenient mode: all non-empty records."""
    return _run_ingest(spark, Inputs(spark, folder).event_log(), "lenient").read(
        "accepted"
    )


def stream_ingest_rejects(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the empty records that lenient mode sends to the dead-letter table."""
    return (
        _run_ingest(spark, Inputs(spark, folder).event_log(), "lenient")
        .read("rejected")
        .drop("reason")
    )


def stream_ingest_validated(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the well-formed, complete events that ``start_ingest`` accepts in strict mode."""
    return _run_ingest(spark, Inputs(spark, folder).event_log(), "strict").read(
        "accepted"
    )


def stream_ingest_quarantine(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the records quarantined in strict mode, with their raw text and rejection reason."""
    return _run_ingest(spark, Inputs(spark, folder).event_log(), "strict").read(
        "rejected"
    )


def latest_events_view(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the ten latest rows of the ``ais`` SQL view after a replay using ``logged_at`` as processing time."""
    lake = _run_ingest(
        spark, Inputs(spark, folder).event_log(), "lenient", now=col("logged_at")
    )
    register_view(lake.read("accepted"), "ais")
    return get_latest_events(spark.table("ais"))


def reject_reprocessing(spark: SparkSession, folder: Folder) -> DataFrame:
    """Reprocess quarantined records with ``start_recovery`` and return the recovered events."""
    lake = _run_ingest(spark, Inputs(spark, folder).event_log(), "strict")
    drain(start_recovery(lake, AVAILABLE_NOW_TRIGGER))
    return lake.read("recovered")


def stream_vessel_enrichment(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return valid events enriched by ``start_enrichment`` with the vessel name and class from historical data."""
    inputs = Inputs(spark, folder)
    lake = EventLake(spark, scratch_path(spark, "lake"))
    registry = materialize(vessel_registry(inputs.clean()))
    drain(
        start_enrichment(
            inputs.log_stream(lake.root), registry, lake, AVAILABLE_NOW_TRIGGER
        )
    )
    return lake.read("enriched")


def log_offset_gaps(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find offset ranges missing from both the accepted and rejected tables of the ingest job."""
    lake = _run_ingest(spark, Inputs(spark, folder).event_log(), "lenient")
    return log_health.find_offset_gaps(
        lake.read("accepted")
        .select(*ORIGIN_COLUMNS)
        .union(lake.read("rejected").select(*ORIGIN_COLUMNS))
    )


def ingest_lateness(spark: SparkSession, folder: Folder) -> DataFrame:
    """Measure late and out-of-order arrival of valid events in the log, per partition and hour."""
    return log_health.compute_lateness(Inputs(spark, folder).valid_events())


def feed_publish(spark: SparkSession, folder: Folder) -> DataFrame:
    """Publish the feed with ``start_feed_publisher`` and read the events back from the topic."""
    return parse_published_events(
        _publish_feed(Inputs(spark, folder), scratch_path(spark, "feed")).read(spark)
    )


def feed_error_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count the messages the publisher skipped per hour, with the feed's error text, to explain missing reports."""
    root = scratch_path(spark, "feed")
    _publish_feed(Inputs(spark, folder), root)
    skipped = skipped_messages_table(spark, root).read()
    return skipped.groupBy("hour_start", "outcome", "message_type", "error").agg(
        F.sum("messages").alias("messages")
    )


def feed_to_lake(
    spark: SparkSession, folder: Folder, area: BoundingBox = SUBSCRIBED_AREA
) -> DataFrame:
    """Run the live pipeline end to end: publish and ingest the reports in ``area``, then read them from the lake."""
    topic = _publish_feed(Inputs(spark, folder), scratch_path(spark, "feed"), [area])
    return _run_ingest(spark, topic, "lenient").read("accepted")


def history_backfill_publish(spark: SparkSession, folder: Folder) -> DataFrame:
    """Publish historical fixes with ``backfill`` and read the events back from the topic."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    backfill(Inputs(spark, folder).fixes(), topic, "history")
    return parse_published_events(topic.read(spark))


def subscription_box_filter(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each live event once per subscriber with a bounding box that contains it."""
    inputs = Inputs(spark, folder)
    return route_to_subscribers(
        feed.normalize_feed(inputs.table("feed_messages")),
        inputs.table("subscription_boxes"),
    )


def feed_message_triage(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count feed messages by hour, outcome and type."""
    return feed.count_message_outcomes(
        feed.parse_messages(Inputs(spark, folder).table("feed_messages"))
    )


def feed_outages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect periods of over two minutes in which the feed delivered no position reports."""
    return feed.detect_outages(
        feed.parse_messages(Inputs(spark, folder).table("feed_messages"))
    )


def _run_ingest(
    spark: SparkSession, source: Topic, mode: Mode, now: Column | None = None
) -> EventLake:
    lake = EventLake(spark, scratch_path(spark, "lake"))
    drain(*start_ingest(source, lake, mode, "earliest", AVAILABLE_NOW_TRIGGER, now))
    return lake


def _publish_feed(
    inputs: Inputs, root: str, boxes: list[BoundingBox] | None = None
) -> FolderTopic:
    topic = FolderTopic(f"{root}/topic")
    make_folder(inputs.spark, topic.path)
    drain(
        start_feed_publisher(
            inputs.feed_stream(), topic, root, boxes, AVAILABLE_NOW_TRIGGER
        )
    )
    return topic
