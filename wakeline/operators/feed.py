"""Convert live-feed messages to position events. The row-wise transformations also support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, when

from wakeline.functions.logic import is_true
from wakeline.functions.messages import (
    FEED_FIELD_NAMES,
    POSITION_REPORT,
    feed_error,
    json_integer,
    json_number,
    parse_feed,
)
from wakeline.functions.times import (
    HOUR,
    elapsed_seconds,
    floor_time,
    format_time,
    time_bucket,
    utc_day,
)
from wakeline.operators.boxes import BoundingBox, filter_within_boxes
from wakeline.operators.core.columns import with_columns_once
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.ordered import Ordering, with_neighbours
from wakeline.schemas import MOTION_COLUMNS
from wakeline.sources.scratch import materialize

PUBLISHED = "published"
OUTAGE_SECONDS = 120


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse ``message`` and replace it with flattened columns.

    Adds ``readable``, ``error`` (the JSON text under that key), ``message_type``, ``has_body`` and the
    five position report fields.
    """
    message = col("_message")
    body = message["Message"][POSITION_REPORT]
    columns = {
        "readable": message.isNotNull(),
        "error": when(message.isNotNull(), feed_error(col("message"))),
        "message_type": message["MessageType"],
        "has_body": body.isNotNull(),
        "mmsi": json_integer(body[FEED_FIELD_NAMES["mmsi"]]),
        **{name: json_number(body[FEED_FIELD_NAMES[name]]) for name in MOTION_COLUMNS},
    }
    parsed = with_columns_once(feed, {"_message": parse_feed(col("message"))})
    return parsed.withColumns(columns).drop("message", "_message")


def drop_feed_errors(parsed: DataFrame) -> DataFrame:
    """Drop messages that are unparseable or have a top-level ``error`` key, regardless of its value."""
    return parsed.filter(col("readable") & col("error").isNull())


def filter_message_types(
    parsed: DataFrame, message_types: Sequence[str] = (POSITION_REPORT,)
) -> DataFrame:
    """Keep messages whose type exactly matches one of ``message_types``."""
    return parsed.filter(col("message_type").isin(*message_types))


def normalize_reports(
    parsed: DataFrame, received_at: Column | None = None
) -> DataFrame:
    """Select the six event fields from messages with a report body, using the receipt time as the event time."""
    event_time = format_time("received_at" if received_at is None else received_at)
    return parsed.filter("has_body").select(
        "mmsi", event_time.alias("base_date_time"), *MOTION_COLUMNS
    )


def build_position_events(
    parsed: DataFrame,
    boxes: Sequence[BoundingBox] | None = None,
    received_at: Column | None = None,
) -> DataFrame:
    """Build publishable events from parsed messages, optionally keeping only those inside any of ``boxes``."""
    events = normalize_reports(
        filter_message_types(drop_feed_errors(parsed)), received_at
    )
    return events if boxes is None else filter_within_boxes(events, boxes)


def normalize_feed(
    feed: DataFrame,
    boxes: Sequence[BoundingBox] | None = None,
    received_at: Column | None = None,
) -> DataFrame:
    """Convert raw feed messages to publishable events."""
    return build_position_events(parse_messages(feed), boxes, received_at)


def outcome() -> Column:
    """Return a parsed message's outcome: ``published`` or its first rejection reason."""
    return (
        when(~col("readable"), "unreadable")
        .when(col("error").isNotNull(), "feed_error")
        .when(~is_true(col("message_type") == POSITION_REPORT), "other_type")
        .when(~col("has_body"), "no_body")
        .otherwise(PUBLISHED)
    )


def count_message_outcomes(
    parsed: DataFrame, extra_group_keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``messages`` by hour, outcome, message type and any ``extra_group_keys``."""
    return parsed.groupBy(
        floor_time("received_at", HOUR).alias("hour_start"),
        outcome().alias("outcome"),
        coalesce("message_type", lit("(none)")).alias("message_type"),
        *extra_group_keys,
    ).agg(count("*").alias("messages"))


def detect_outages(
    parsed: DataFrame, threshold_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Detect periods without a position report and count the other messages received during each."""
    receipts = materialize(
        parsed.select("received_at", (outcome() == PUBLISHED).alias("published"))
    )
    # An outage cannot fit inside a threshold-sized bucket, so only each bucket's first and last reports matter.
    bucket_bounds = (
        receipts.filter("published")
        .groupBy(time_bucket("received_at", threshold_seconds))
        .agg(
            F.min("received_at").alias("first_heard"),
            F.max("received_at").alias("last_heard"),
        )
        .select("first_heard", "last_heard", utc_day("first_heard").alias("day"))
    )
    outages = materialize(
        with_neighbours(bucket_bounds, Ordering((), "first_heard", "day"))
        .select(
            col("last_heard").alias("silent_from"),
            col("next.first_heard").alias("silent_until"),
        )
        .withColumn("seconds", elapsed_seconds("silent_from", "silent_until"))
        .filter(col("seconds") > threshold_seconds)
    )
    outage_hours = outages.withColumn(
        "hour",
        explode(
            sequence(
                time_bucket("silent_from", HOUR), time_bucket("silent_until", HOUR)
            )
        ),
    )
    unpublished = receipts.filter(~col("published")).select(
        "received_at", time_bucket("received_at", HOUR).alias("hour")
    )
    outage_messages = lookup_join(unpublished, outage_hours, ["hour"]).filter(
        "silent_from < received_at AND received_at < silent_until"
    )
    return (
        outages.unionByName(outage_messages, allowMissingColumns=True)
        .groupBy(*outages.columns)
        .agg(count("received_at").alias("other_messages"))
    )
