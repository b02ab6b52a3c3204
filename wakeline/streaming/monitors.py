"""Monitoring queries for the event log. They keep one state row per hour or day, so they need no watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, count, count_if, inline, lit
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.times import HOUR, floor_time, utc_day
from wakeline.operators.events import REJECT_REASONS, decode_events, valid_events
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import PartitionedTable
from wakeline.streaming.runner import Trigger, for_each_batch, state_partitions

ALERT_SAMPLE_ONE_IN = 10
HEAVY_SENDER_MIN_SHARE = 0.0025

# With this many counters, the frequent-items sketch's error is below 0.05% of a day's records.
_MAX_TRACKED_SENDERS = 6000
_NUM_STATE_STORES = 2


def reject_rate_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of total record counts and reject counts by reason, per log hour."""
    counts_ddl = ", ".join(f"{name} bigint" for name in ("records", *REJECT_REASONS))
    schema = f"hour_start timestamp, {counts_ddl}, reject_share double, alert boolean, day date"
    return PartitionedTable(spark, f"{root}/reject_rates", schema, ("day",))


def heavy_sender_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of MMSIs that sent at least ``HEAVY_SENDER_MIN_SHARE`` of the valid events, per log day."""
    schema = "mmsi bigint, records bigint, day_records bigint, log_day date"
    return PartitionedTable(spark, f"{root}/heavy_senders", schema, ("log_day",))


def start_reject_rates(
    records: DataFrame, root: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start the query that maintains hourly reject rates. ``alert`` is set when an hour's rate exceeds 10%."""
    table = reject_rate_table(records.sparkSession, root)
    rates = (
        decode_events(records)
        .groupBy(floor_time("logged_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("records"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in REJECT_REASONS
            ),
            (count("reason") / count("*")).alias("reject_share"),
            (count("reason") * ALERT_SAMPLE_ONE_IN > count("*")).alias("alert"),
        )
        .withColumn("day", utc_day("hour_start"))
    )

    def upsert_batch(updated_hours: DataFrame, _: int) -> None:
        table.upsert(materialize(updated_hours), ["hour_start"])

    with state_partitions(records.sparkSession, _NUM_STATE_STORES):
        return for_each_batch(
            rates, upsert_batch, f"{root}/checkpoints/reject_rates", trigger, "update"
        )


def start_heavy_senders(
    records: DataFrame, root: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start the query that maintains daily heavy senders, using one fixed-size sketch per day."""
    table = heavy_sender_table(records.sparkSession, root)
    top_k = int(2 / HEAVY_SENDER_MIN_SHARE)
    top_senders = call_function(
        "approx_top_k", col("mmsi"), lit(top_k), lit(_MAX_TRACKED_SENDERS)
    )
    daily_stats = (
        valid_events(records)
        .groupBy(utc_day("logged_at").alias("log_day"))
        .agg(top_senders.alias("leaders"), count("*").alias("day_records"))
    )

    def write_batch(updated_days: DataFrame, _: int) -> None:
        updates = materialize(updated_days)
        senders = updates.select(
            inline("leaders").alias("mmsi", "records"), "day_records", "log_day"
        )
        heavy_senders = senders.filter(
            col("records") >= col("day_records") * HEAVY_SENDER_MIN_SHARE
        )
        table.replace_keys(updates.select("log_day"), heavy_senders)

    with state_partitions(records.sparkSession, _NUM_STATE_STORES):
        return for_each_batch(
            daily_stats,
            write_batch,
            f"{root}/checkpoints/heavy_senders",
            trigger,
            "update",
        )
