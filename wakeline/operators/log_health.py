"""Completeness and timeliness checks for the event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, shiftright, when

from wakeline.functions.times import (
    HOUR,
    MINUTE,
    elapsed_seconds,
    floor_time,
    time_bucket,
)
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.ordered import (
    Ordering,
    with_preceding_max,
    with_neighbours,
)
from wakeline.operators.core.percentiles import exact_percentiles
from wakeline.schemas import ORIGIN_COLUMNS
from wakeline.sources.scratch import materialize

LATE_SECONDS = 10 * MINUTE

_OFFSET_BLOCK_BITS = 18


def compute_partition_totals(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Summarize ingested records per partition. Without duplicates, the record counts sum to ``distinct_offsets``."""
    offsets = accepted.select(*ORIGIN_COLUMNS, lit(True).alias("accepted")).union(
        rejected.select(*ORIGIN_COLUMNS, lit(False))
    )
    return offsets.groupBy("topic", "partition").agg(
        count_if("accepted").alias("accepted_records"),
        count_if(~col("accepted")).alias("rejected_records"),
        count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between the first and last offset of each topic partition."""
    offsets = records.select(
        *ORIGIN_COLUMNS, shiftright("offset", _OFFSET_BLOCK_BITS).alias("block")
    )
    return (
        with_neighbours(offsets, Ordering(("topic", "partition"), "offset", "block"))
        .filter(col("next.offset") - 1 > col("offset"))
        .select(
            "topic",
            "partition",
            (col("offset") + 1).alias("first_missing"),
            (col("next.offset") - 1).alias("last_missing"),
            (col("next.offset") - 1 - col("offset")).alias("missing"),
        )
    )


def compute_lateness(events: DataFrame) -> DataFrame:
    """Compute lateness and out-of-order metrics for valid events, per partition and hour of log time.

    An event is out of order if a newer event from the same vessel was logged strictly before it, in any partition.
    """
    group_keys = ("topic", "partition", "hour_start")
    event_counts = materialize(
        events.groupBy(
            "topic", "partition", "mmsi", "logged_at", "base_date_time"
        ).count()
    )
    delay = elapsed_seconds("base_date_time", "logged_at")
    event_delays = event_counts.withColumns(
        {"hour_start": floor_time("logged_at", HOUR), "delay": delay}
    )

    def count_records_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    hourly_counts = (
        lookup_join(
            event_delays,
            materialize(_find_out_of_order_arrivals(event_counts)),
            ["mmsi", "logged_at"],
            "left",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("records"),
            count_records_if(col("delay") > LATE_SECONDS).alias("late_records"),
            count_records_if(col("delay") < 0).alias("early_records"),
            count_records_if(col("newest_so_far") > col("base_date_time")).alias(
                "out_of_order"
            ),
        )
    )
    delay_percentiles = exact_percentiles(
        event_delays,
        group_keys,
        "delay",
        {"median_delay": 0.5, "p95_delay": 0.95, "max_delay": 1.0},
    )
    return hourly_counts.join(delay_percentiles, list(group_keys))


def _find_out_of_order_arrivals(events: DataFrame) -> DataFrame:
    """Find log timestamps with an event older than the vessel's previous maximum event time, ``newest_so_far``.

    A backfill can log any number of events at one timestamp, so aggregate by timestamp before applying the window.
    """
    event_time_bounds = F.min("base_date_time").alias("oldest"), F.max(
        "base_date_time"
    ).alias("newest")
    arrivals = (
        events.groupBy("mmsi", "logged_at")
        .agg(*event_time_bounds)
        .withColumn("minute", time_bucket("logged_at", MINUTE))
    )
    with_running_max = with_preceding_max(
        arrivals, Ordering(("mmsi",), "logged_at", "minute"), "newest", "newest_so_far"
    )
    return with_running_max.filter("newest_so_far > oldest").select(
        "mmsi", "logged_at", "newest_so_far"
    )
