"""Publish events to the log, either streamed from the live feed or backfilled from historical data."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wakeline.concurrency import run_concurrently
from wakeline.operators.boxes import BoundingBox
from wakeline.operators.events import encode_events, fixes_to_events
from wakeline.operators.feed import (
    PUBLISHED,
    parse_messages,
    build_position_events,
    count_message_outcomes,
)
from wakeline.sources import files
from wakeline.sources.tables import PartitionedTable, write_table
from wakeline.sources.topics import Topic
from wakeline.streaming.runner import Trigger, for_each_batch

_SKIPPED_SCHEMA = "hour_start timestamp, outcome string, message_type string, error string, messages bigint"


def skipped_messages_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of per-batch counts of feed errors (by error text) and other unpublished messages."""
    return PartitionedTable(
        spark,
        f"{root}/skipped_messages",
        f"{_SKIPPED_SCHEMA}, batch bigint",
        ("batch",),
    )


def start_feed_publisher(
    feed: DataFrame,
    destination: Topic,
    root: str,
    boxes: Sequence[BoundingBox] | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish the position reports in a stream of feed messages as JSON events, optionally filtered to ``boxes``.

    Bad messages never fail the job. Unpublished messages are counted in ``skipped_messages_table``.
    """
    checkpoint = f"{root}/checkpoints/feed_publisher"

    def publish_batch(messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        # The query ID is stable across restarts but changes with a new checkpoint, where batch IDs restart from 0.
        query_id = json.loads(files.read_bytes(spark, f"{checkpoint}/metadata"))["id"]
        parsed = parse_messages(messages).persist()
        try:
            run_concurrently(
                spark,
                lambda: destination.publish(
                    encode_events(build_position_events(parsed, boxes)),
                    f"{query_id}-{batch_id}",
                ),
                lambda: _write_skipped_report(
                    parsed,
                    f"{skipped_messages_table(spark, root).path}/batch={batch_id}",
                ),
            )
        finally:
            parsed.unpersist()

    return for_each_batch(feed, publish_batch, checkpoint, trigger)


def backfill(fixes: DataFrame, destination: Topic, name: str) -> None:
    """Publish each fix as an event. For a folder topic, ``name`` acts as an idempotency key."""
    destination.publish(encode_events(fixes_to_events(fixes)), name)


def _write_skipped_report(parsed: DataFrame, path: str) -> None:
    write_table(
        count_message_outcomes(parsed, ["error"]).filter(col("outcome") != PUBLISHED),
        path,
    )
