"""CLI commands for publishing, ingesting and monitoring live events."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.cli.options import CommandRegistry, Options, option, required_option, show
from wakeline.jobs import compaction
from wakeline.operators.boxes import BoundingBox
from wakeline.operators.events import get_latest_events, register_view
from wakeline.sources.tables import read_table
from wakeline.sources.topics import (
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
    read_feed_stream,
)
from wakeline.streaming import live_fixes, live_views, monitors, publish
from wakeline.streaming.feed_match import start_feed_match
from wakeline.streaming.ingest import (
    EventLake,
    start_enrichment,
    start_ingest,
    start_recovery,
)
from wakeline.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, drain, supervise

commands = CommandRegistry()

_ROOT_OPTION = required_option("--root", "the job's folder of tables and checkpoints")
_NAME_OPTION = required_option(
    "--name", "a name that keeps a rerun from publishing to a folder twice"
)
_STARTING_OPTION = option(
    "--starting",
    "counts for the first run only",
    choices=("earliest", "latest"),
    default="latest",
)
_VIEWS = {
    "traffic": live_views.WindowTraffic,
    "sessions": live_views.TrackSessions,
    "silences": live_views.SilenceAlerts,
    "proximity": live_views.ProximityAlerts,
}


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers that hold the topic"
    )
    backend_group.add_argument(
        "--log", metavar="FOLDER", help="a folder that stands in for the topic"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC)


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--feed",
        required=True,
        help="captured messages, as Parquet with received_at and message",
    )
    parser.add_argument(
        "--lines",
        action="store_true",
        help="the capture is text with one message a line",
    )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once all present input is processed",
    )
    parser.add_argument(
        "--every",
        type=int,
        default=60,
        metavar="SECONDS",
        help="the micro-batch interval",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        metavar="N",
        help="the most files, or Kafka records, in a batch",
    )


@commands.add(
    _add_feed_options,
    _add_topic_options,
    _ROOT_OPTION,
    _add_trigger_options,
    option(
        "--box",
        "repeatable",
        action="append",
        nargs=4,
        type=float,
        metavar=("SOUTH", "NORTH", "WEST", "EAST"),
    ),
)
def publish_feed(spark: SparkSession, options: Options) -> None:
    """Publish position reports from captured feed messages as events."""
    feed_df = _open_feed_stream(spark, options)
    boxes = options.box and [BoundingBox(*bounds) for bounds in options.box]
    _await_queries(
        options,
        publish.start_feed_publisher(
            feed_df, _build_topic(options), options.root, boxes, _build_trigger(options)
        ),
    )


@commands.add(
    required_option("--events", "text files with one JSON event a line"),
    _add_topic_options,
    _NAME_OPTION,
)
def publish_events(spark: SparkSession, options: Options) -> None:
    """Publish lines of text to the topic unchanged."""
    _build_topic(options).publish(spark.read.text(options.events), options.name)


@commands.add(
    required_option("--fixes", "the table of fixes"), _add_topic_options, _NAME_OPTION
)
def backfill(spark: SparkSession, options: Options) -> None:
    """Publish stored fixes as events."""
    publish.backfill(
        read_table(spark, options.fixes), _build_topic(options), options.name
    )


@commands.add(
    _add_topic_options,
    _STARTING_OPTION,
    _ROOT_OPTION,
    _add_trigger_options,
    option(
        "--mode",
        "lenient rejects only empty records",
        choices=("strict", "lenient"),
        default="strict",
    ),
)
def ingest(spark: SparkSession, options: Options) -> None:
    """Append each event log record to the accepted or rejected table."""
    lake = EventLake(spark, options.root)
    _await_queries(
        options,
        *start_ingest(
            _build_topic(options),
            lake,
            options.mode,
            options.starting,
            _build_trigger(options),
        ),
    )


@commands.add(_ROOT_OPTION, _add_trigger_options)
def recover(spark: SparkSession, options: Options) -> None:
    """Repair quarantined records and write them to the recovered table."""
    _await_queries(
        options, start_recovery(EventLake(spark, options.root), _build_trigger(options))
    )


@commands.add(
    _add_topic_options,
    _STARTING_OPTION,
    required_option("--vessels", "the vessel table"),
    _ROOT_OPTION,
    _add_trigger_options,
)
def enrich(spark: SparkSession, options: Options) -> None:
    """Enrich valid events with vessel name and class, and append them to the enriched table."""
    registry_df = read_table(spark, options.vessels)
    lake = EventLake(spark, options.root)
    _await_queries(
        options,
        start_enrichment(
            _records(spark, options), registry_df, lake, _build_trigger(options)
        ),
    )


@commands.add(
    _add_topic_options,
    _STARTING_OPTION,
    _ROOT_OPTION,
    _add_trigger_options,
    option("--view", "repeatable", action="append", choices=_VIEWS, default=[]),
    option("--zones", "a table of sea zones, to keep geofence transitions too"),
)
def live(spark: SparkSession, options: Options) -> None:
    """Keep live fixes, latest positions, the log monitors and the selected views up to date."""
    records_df = _records(spark, options)
    root = options.root
    trigger = _build_trigger(options)
    views = [_VIEWS[name](spark, root) for name in dict.fromkeys(options.view)]
    if options.zones:
        views.append(
            live_views.GeofenceTransitions(
                spark, root, read_table(spark, options.zones)
            )
        )
    _await_queries(
        options,
        live_fixes.start_live_fixes(records_df, root, views, trigger),
        live_fixes.start_latest_positions(records_df, root, trigger),
        monitors.start_reject_rates(records_df, root, trigger),
        monitors.start_heavy_senders(records_df, root, trigger),
    )


@commands.add(
    _add_feed_options,
    _add_topic_options,
    _STARTING_OPTION,
    _ROOT_OPTION,
    _add_trigger_options,
)
def match_feed(spark: SparkSession, options: Options) -> None:
    """Maintain a count of matching log records for each feed report."""
    _await_queries(
        options,
        start_feed_match(
            _open_feed_stream(spark, options),
            _records(spark, options),
            options.root,
            _build_trigger(options),
        ),
    )


@commands.add(_ROOT_OPTION, option("--sql", "a statement to run instead"))
def inspect(spark: SparkSession, options: Options) -> None:
    """Show the latest accepted events, or run SQL against all accepted events through the 'ais' view."""
    accepted_df = EventLake(spark, options.root).read("accepted")
    register_view(accepted_df)
    show(spark.sql(options.sql) if options.sql else get_latest_events(accepted_df))


@commands.add(_ROOT_OPTION, required_option("--target", "the compacted table"))
def compact(spark: SparkSession, options: Options) -> None:
    """Write a compacted copy of the accepted events, with a few large files per day."""
    compacted_df = compaction.compact_events(
        EventLake(spark, options.root).read("accepted"), options.target
    )
    show(compaction.describe_days(compacted_df).orderBy("event_day"))


def _build_topic(options: Options) -> Topic:
    batch_size = getattr(options, "batch_size", None)
    if options.kafka:
        return KafkaTopic(options.kafka, options.topic, records_per_batch=batch_size)
    return FolderTopic(options.log, options.topic, files_per_batch=batch_size)


def _open_feed_stream(spark: SparkSession, options: Options) -> DataFrame:
    return read_feed_stream(
        spark, options.feed, options.batch_size, lines=options.lines
    )


def _records(spark: SparkSession, options: Options) -> DataFrame:
    return _build_topic(options).read_stream(
        spark, options.starting, f"{options.root}/checkpoints"
    )


def _build_trigger(options: Options) -> Trigger:
    return (
        AVAILABLE_NOW_TRIGGER
        if options.catch_up
        else {"processingTime": f"{options.every} seconds"}
    )


def _await_queries(options: Options, *queries: StreamingQuery) -> None:
    (drain if options.catch_up else supervise)(*queries)
