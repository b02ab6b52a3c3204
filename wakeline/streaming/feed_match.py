"""Reconciliation job that checks that live feed reports also reach the event log.

A stream-stream outer join requires a watermark and would drop late records. Instead, both sides are stored in
hourly partitions, and each micro-batch recomputes match counts for its new reports and any its log records match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.times import MINUTE, parse_time, shift_time
from wakeline.operators.core.joins import range_join
from wakeline.operators.events import valid_events
from wakeline.operators.feed import normalize_feed
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import PartitionedTable
from wakeline.streaming.hours import hourly_table, read_hours, with_hour
from wakeline.streaming.runner import Trigger, for_each_batch

TOLERANCE_SECONDS = 5

_REPORT_KEY = ("mmsi", "event_time")
_MATCH_COUNT_SCHEMA = (
    "mmsi bigint, event_time timestamp, matches bigint, first_logged_at timestamp"
)


def feed_match_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of matching log record counts for each vessel and second reported by the feed."""
    return hourly_table(spark, f"{root}/feed_matches", _MATCH_COUNT_SCHEMA)


def start_feed_match(
    feed: DataFrame, records: DataFrame, root: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that updates match counts from the feed and log streams, regardless of arrival order."""
    spark = feed.sparkSession
    match_table = feed_match_table(spark, root)
    state_table = hourly_table(
        spark, f"{root}/state/feed_matches", f"{_MATCH_COUNT_SCHEMA}, batch bigint"
    )
    feed_df = normalize_feed(feed).select(
        "mmsi", parse_time(col("base_date_time")).alias("event_time")
    )
    log_df = valid_events(records).select(
        "mmsi", col("base_date_time").alias("event_time"), "logged_at"
    )
    combined_df = log_df.unionByName(
        feed_df.filter(col("mmsi").isNotNull()), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_df = materialize(
            with_hour(batch_df, "event_time")
            .groupBy(*_REPORT_KEY, *match_table.partition_by)
            .agg(
                count("logged_at").alias("matches"),
                F.min("logged_at").alias("first_logged_at"),
                bool_or(col("logged_at").isNull()).alias("reported"),
            )
        )
        reports_df = agg_df.filter("reported").select(*_REPORT_KEY)
        log_counts_df = (
            agg_df.filter(col("matches") > 0)
            .drop("reported")
            .withColumn("batch", lit(batch_id).cast("bigint"))
        )
        is_first_batch = not state_table.exists()
        state_table.append(log_counts_df)
        if not is_first_batch:
            match_table.recover()
            affected_df = _join_within_tolerance(
                _stored_near(match_table, log_counts_df).select(*_REPORT_KEY),
                log_counts_df,
            ).select(*_REPORT_KEY)
            reports_df = materialize(reports_df.union(affected_df).distinct())
            # Deduplicate, because a replayed batch appends identical rows, including the batch ID.
            log_counts_df = _stored_near(state_table, reports_df).distinct()
        match_table.upsert(
            materialize(_count_matches(reports_df, log_counts_df)), _REPORT_KEY
        )

    return for_each_batch(
        combined_df, process_batch, f"{root}/checkpoints/feed_matches", trigger
    )


def _count_matches(reports_df: DataFrame, log_counts_df: DataFrame) -> DataFrame:
    zero_counts_df = reports_df.withColumn("matches", lit(0))
    return (
        _join_within_tolerance(reports_df, log_counts_df)
        .unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy(*_REPORT_KEY)
        .agg(
            F.sum("matches").alias("matches"),
            F.min("first_logged_at").alias("first_logged_at"),
        )
        .transform(with_hour, "event_time")
    )


def _join_within_tolerance(
    reports_df: DataFrame, log_counts_df: DataFrame
) -> DataFrame:
    """Range-join reports to log record counts for the same vessel within ``TOLERANCE_SECONDS``."""
    intervals_df = log_counts_df.select(
        "mmsi",
        shift_time("event_time", -TOLERANCE_SECONDS).alias("earliest"),
        shift_time("event_time", TOLERANCE_SECONDS).alias("latest"),
        "matches",
        "first_logged_at",
    )
    return range_join(
        reports_df,
        intervals_df,
        ["mmsi"],
        "event_time",
        ("earliest", "latest"),
        MINUTE // 2,
    )


def _stored_near(table: PartitionedTable, df: DataFrame) -> DataFrame:
    return read_hours(
        table,
        df,
        *(shift_time("event_time", sign * TOLERANCE_SECONDS) for sign in (-1, 1)),
    )
