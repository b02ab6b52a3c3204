"""Tables of live fixes that stay correct under arbitrarily late or duplicate events.

A watermark would drop late events, and a state store without one would grow unbounded. The stored table
therefore serves as the state: a micro-batch reads only the affected hourly partitions, and every step is idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from wakeline.concurrency import run_concurrently
from wakeline.operators.events import valid_events
from wakeline.operators.fixes import (
    ARRIVAL_ORDER_COLUMNS,
    live_fixes,
    extract_live_positions,
)
from wakeline.schemas import FIX_KEY, MOTION_COLUMNS, MOTION_SCHEMA, ORIGIN_SCHEMA
from wakeline.sources import files
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import MergeOnReadTable, PartitionedTable
from wakeline.streaming.hours import hourly_table, read_hours, with_hour
from wakeline.streaming.runner import Trigger, for_each_batch

_LIVE_FIX_SCHEMA = f"mmsi bigint, fix_time timestamp, {MOTION_SCHEMA}, logged_at timestamp, {ORIGIN_SCHEMA}"
_VESSEL_BUCKETS = 8


@dataclass(frozen=True)
class FixBatch:
    """A micro-batch that has been merged into the live fixes table.

    ``fixes`` holds the stored fixes that came from its records. ``is_new`` is false for corrections and redeliveries.
    """

    records: DataFrame
    fixes: DataFrame
    table: PartitionedTable

    def stored_fixes(
        self, periods: DataFrame, start: Column | str, end: Column | str
    ) -> DataFrame:
        """Read all stored fixes from the hourly partitions that overlap ``periods``."""
        return read_hours(self.table, periods, start, end)


class LiveView(Protocol):
    """A materialized view of the live fixes."""

    table: PartitionedTable

    def build(self, fixes: DataFrame, records: DataFrame) -> None:
        """Rebuild the whole view from all stored fixes. ``records`` holds the current micro-batch."""

    def refresh(self, arrival: FixBatch) -> None:
        """Recompute only the rows that the micro-batch can affect."""


def live_fix_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of one fix per vessel and second, with the log time and origin of its source record."""
    return hourly_table(spark, f"{root}/live_fixes", _LIVE_FIX_SCHEMA, "fix_day")


def latest_position_table(spark: SparkSession, root: str) -> MergeOnReadTable:
    """Return the table of each vessel's latest live fix and earliest fix time.

    An upsert writes rows only for the updated vessels. They supersede older rows on read; compaction removes those.
    """
    schema = f"{_LIVE_FIX_SCHEMA}, first_time timestamp, bucket int"
    return MergeOnReadTable(
        spark, f"{root}/latest_positions", schema, ("bucket",), _latest
    )


def start_live_fixes(
    records: DataFrame,
    root: str,
    views: Sequence[LiveView] = (),
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start the query that maintains the live fixes table, and any ``views`` of it, from a stream of log records.

    Views may change between restarts. A view that is new or has missed micro-batches is rebuilt from the stored fixes.
    """
    table = live_fix_table(records.sparkSession, root)

    def process_batch(batch: DataFrame, number: int) -> None:
        fixes = with_hour(live_fixes(valid_events(batch)), "fix_time", "fix_day")
        if table.exists():
            fixes = _merge_fixes(table, materialize(fixes))
        else:
            table.append(fixes)
            fixes = fixes.withColumn("is_new", lit(True))
        arrival = FixBatch(batch, fixes, table)
        run_concurrently(
            batch.sparkSession,
            *(partial(_update_view, view, arrival, number) for view in views),
        )

    return for_each_batch(
        records, process_batch, f"{root}/checkpoints/live_fixes", trigger
    )


def start_latest_positions(
    records: DataFrame, root: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start the query that maintains the latest positions table from a stream of log records."""
    table = latest_position_table(records.sparkSession, root)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        merge_latest(table, extract_live_positions(valid_events(batch)))

    return for_each_batch(
        records, upsert_batch, f"{root}/checkpoints/latest_positions", trigger
    )


def merge_latest(table: MergeOnReadTable, positions: DataFrame) -> None:
    """Idempotently upsert live positions into the latest positions table."""
    updates = _latest(positions.withColumn("first_time", col("fix_time")))
    table.append(materialize(updates) if table.exists() else updates)


def _latest(rows: DataFrame) -> DataFrame:
    latest_fix = F.min(
        struct(
            -unix_seconds("fix_time"),
            *ARRIVAL_ORDER_COLUMNS,
            "fix_time",
            *MOTION_COLUMNS,
        )
    )
    fix_columns = (
        latest_fix[name].alias(name)
        for name in ("fix_time", *MOTION_COLUMNS, *ARRIVAL_ORDER_COLUMNS)
    )
    return (
        rows.groupBy("mmsi")
        .agg(*fix_columns, F.min("first_time").alias("first_time"))
        .withColumn("bucket", pmod(F.hash("mmsi"), lit(_VESSEL_BUCKETS)))
    )


def _update_view(view: LiveView, arrival: FixBatch, number: int) -> None:
    """Refresh a view incrementally if it has processed every earlier micro-batch; otherwise rebuild it."""
    spark = view.table.spark
    marker_path = f"{view.table.path}/_last_batch"
    last_batch_id = (
        files.read_bytes(spark, marker_path).decode()
        if files.exists(spark, marker_path)
        else None
    )
    if last_batch_id in (str(number - 1), str(number)):
        view.refresh(arrival)
    else:
        view.build(arrival.table.read(), arrival.records)
    files.write_text(spark, marker_path, str(number))


def _merge_fixes(table: PartitionedTable, fixes: DataFrame) -> DataFrame:
    """Merge fixes into the table, keeping the earliest record per key, and return the retained input fixes.

    An hourly partition is rewritten only if an earlier record arrives out of order.
    """
    table.recover()
    stored = table.read(table.partitions_of(fixes)).select(
        *FIX_KEY, struct(*ARRIVAL_ORDER_COLUMNS).alias("holder")
    )
    joined = fixes.join(stored, list(FIX_KEY), "left").withColumn(
        "is_new", isnull("holder")
    )
    retained = materialize(
        joined.filter(col("is_new") | (struct(*ARRIVAL_ORDER_COLUMNS) <= col("holder")))
    )
    table.append(retained.filter("is_new").select(fixes.columns))
    table.upsert(
        retained.filter(struct(*ARRIVAL_ORDER_COLUMNS) < col("holder")).select(
            fixes.columns
        ),
        FIX_KEY,
    )
    return retained.drop("holder")
