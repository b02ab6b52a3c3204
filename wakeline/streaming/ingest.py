"""Streaming ingestion from the event log into the lake, plus the recovery and enrichment jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.ais import UNKNOWN_CLASS
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.events import (
    Mode,
    accepted_events,
    decode_events,
    recover_events,
    rejected_events,
    valid_events,
)
from wakeline.schemas import EVENT_FIELDS, EVENT_SCHEMA, ORIGIN_COLUMNS, ORIGIN_SCHEMA
from wakeline.sources.tables import read_table
from wakeline.sources.topics import StartingOffsets, Topic
from wakeline.streaming.runner import Trigger, append_stream

_REJECTED_SCHEMA = (
    f"raw_value string, {ORIGIN_SCHEMA}, rejected_at timestamp, reason string"
)
_SCHEMAS = {
    "accepted": f"{EVENT_SCHEMA}, {ORIGIN_SCHEMA}, processed_at timestamp",
    "rejected": _REJECTED_SCHEMA,
    "recovered": f"{EVENT_SCHEMA}, {ORIGIN_SCHEMA}, reason string",
    "enriched": f"{ORIGIN_SCHEMA}, {EVENT_SCHEMA}, known boolean, vessel_name string, vessel_class string",
}


@dataclass(frozen=True)
class EventLake:
    """The append-only tables ``accepted``, ``rejected``, ``recovered`` and ``enriched`` under one root directory."""

    spark: SparkSession
    root: str

    @property
    def checkpoints(self) -> str:
        """The directory that holds one checkpoint per table."""
        return f"{self.root}/checkpoints"

    def path(self, table: str) -> str:
        """Return a table's directory. Only the table's own streaming query may write to it."""
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read a table's committed rows. Records rejected in lenient mode have no ``reason``."""
        return read_table(self.spark, self.path(table), _SCHEMAS[table])

    def append(self, table: str, df: DataFrame, trigger: Trigger) -> StreamingQuery:
        """Start the query that appends to a table, or resume it from its checkpoint."""
        return append_stream(
            df, self.path(table), f"{self.checkpoints}/{table}", trigger
        )


def start_ingest(
    source: Topic,
    lake: EventLake,
    mode: Mode = "strict",
    starting: StartingOffsets = "latest",
    trigger: Trigger = None,
    now: Column | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the two queries that route every log record to either ``accepted`` or ``rejected``.

    Pass them to ``supervise``, or to ``drain`` when using ``AVAILABLE_NOW_TRIGGER``, so that neither keeps running
    if the other fails. ``now`` overrides the processing time, for example with ``logged_at`` in a replay.
    """
    decoded = decode_events(source.read_stream(lake.spark, starting, lake.checkpoints))
    accepted_query = lake.append(
        "accepted", accepted_events(decoded, mode, now), trigger
    )
    try:
        return accepted_query, lake.append(
            "rejected", rejected_events(decoded, mode, now), trigger
        )
    except BaseException:
        accepted_query.stop()
        raise


def start_recovery(lake: EventLake, trigger: Trigger = None) -> StreamingQuery:
    """Stream the ``rejected`` table and append each repairable record to ``recovered`` exactly once."""
    quarantined = lake.spark.readStream.schema(_REJECTED_SCHEMA).parquet(
        lake.path("rejected")
    )
    return lake.append("recovered", recover_events(quarantined), trigger)


def start_enrichment(
    records: DataFrame, registry: DataFrame, lake: EventLake, trigger: Trigger = None
) -> StreamingQuery:
    """Append each valid event to ``enriched`` with its vessel's name and class from a stored registry."""
    vessels = registry.select(
        "mmsi", lit(True).alias("known"), "vessel_name", "vessel_class"
    )
    enriched = lookup_join(valid_events(records), vessels, ["mmsi"], "left")
    output = enriched.select(*ORIGIN_COLUMNS, *EVENT_FIELDS, *vessels.columns[1:])
    return lake.append(
        "enriched",
        output.fillna({"known": False, "vessel_class": UNKNOWN_CLASS}),
        trigger,
    )
