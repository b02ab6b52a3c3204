"""Tests for the publisher and ingest job across shutdowns, restarts and failures. Malformed input is synthetic."""

import signal
import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.support.compare import assert_same_rows, to_arrow
from tests.support.rows import (
    FEED_ARROW_SCHEMA,
    Fix,
    append_parquet_file,
    at,
    data_files,
    make_log_table,
    message,
    payload,
    collect_sorted,
    make_arrow_table,
)
from tests.support.streams import delete_last_commit
from wakeline.jobs.compaction import compact_events, describe_days
from wakeline.operators.events import parse_published_events
from wakeline.sources.tables import create_small_df
from wakeline.sources.topics import FolderTopic, read_feed_stream
from wakeline.streaming.ingest import (
    EventLake,
    start_enrichment,
    start_ingest,
    start_recovery,
)
from wakeline.streaming.publish import skipped_messages_table, start_feed_publisher
from wakeline.streaming.runner import AVAILABLE_NOW_TRIGGER, drain, supervise

FIX = Fix(211_000_001, 0, 10.5, 54.0)
GOOD = payload(FIX)
CURABLE = payload(FIX, sog="2.5")
BLANK = b" "


class IngestFixture:
    """Test harness with an appendable event log and the lake it is ingested into."""

    def __init__(self, spark, root):
        self.topic = FolderTopic(f"{root}/log")
        self.lake = EventLake(spark, f"{root}/lake")
        self.size = 0

    def log(self, *payloads):
        append_parquet_file(Path(self.topic.path), make_log_table(payloads, self.size))
        self.size += len(payloads)

    def run(self, mode="strict", starting="earliest"):
        drain(
            *start_ingest(self.topic, self.lake, mode, starting, AVAILABLE_NOW_TRIGGER)
        )
        return self.offsets("accepted"), self.offsets("rejected")

    def offsets(self, table):
        return [
            offset
            for (offset,) in collect_sorted(self.lake.read(table).select("offset"))
        ]


@pytest.fixture
def job(spark, tmp_path):
    return IngestFixture(spark, tmp_path)


def test_ingest_is_exactly_once_across_restarts(job):
    job.log(GOOD, BLANK)
    assert job.run() == ([0], [1])
    job.log(CURABLE, GOOD)
    assert job.run() == job.run() == ([0, 3], [1, 2])
    delete_last_commit(job.lake.root)
    assert job.run() == ([0, 3], [1, 2])


def test_latest_starting_offset_applies_only_to_first_run(job):
    job.log(GOOD, BLANK)
    assert job.run(starting="latest") == ([], [])
    job.log(GOOD, BLANK)
    assert job.run(starting="latest") == ([2], [3])


def test_stopping_one_query_stops_the_other(job):
    job.log(GOOD)
    accepted_query, rejected_query = start_ingest(job.topic, job.lake)
    rejected_query.stop()
    supervise(accepted_query, rejected_query)
    assert not accepted_query.isActive


def test_interrupt_stops_both_queries(job):
    job.log(GOOD)
    queries = start_ingest(job.topic, job.lake)
    with pytest.raises(KeyboardInterrupt):
        threading.Timer(
            1, signal.pthread_kill, (threading.get_ident(), signal.SIGINT)
        ).start()
        supervise(*queries)
    assert not any(query.isActive for query in queries)


def test_failure_propagates_and_stops_both_queries(job):
    job.log(GOOD)
    failing_timestamp = timestamp_seconds(lit(1) / col("offset"))
    queries = start_ingest(
        job.topic, job.lake, starting="earliest", now=failing_timestamp
    )
    with pytest.raises(StreamingQueryException):
        supervise(*queries)
    assert not any(query.isActive for query in queries)


def test_recovery_and_enrichment_process_each_record_once(spark, job):
    registry = create_small_df(
        spark,
        [(FIX.mmsi, "GULL", "tug")],
        "mmsi bigint, vessel_name string, vessel_class string",
    )
    for mmsi in (FIX.mmsi, 7):
        job.log(CURABLE, BLANK, payload(FIX, mmsi=mmsi))
        job.run()
        records = job.topic.read_stream(spark, "earliest", job.lake.checkpoints)
        drain(
            start_recovery(job.lake, AVAILABLE_NOW_TRIGGER),
            start_enrichment(records, registry, job.lake, AVAILABLE_NOW_TRIGGER),
        )
    assert job.offsets("recovered") == [0, 3]
    enriched = job.lake.read("enriched").select(
        "offset", "known", "vessel_name", "vessel_class"
    )
    assert collect_sorted(enriched) == [
        (2, True, "GULL", "tug"),
        (5, False, None, "unknown"),
    ]


def test_compaction_copies_only_committed_rows(job, tmp_path):
    for _ in range(3):
        job.log(*[GOOD] * 40, payload(FIX._replace(second=-1)), b"ping")
        job.run("lenient")
    committed = to_arrow(job.lake.read("accepted"))
    append_parquet_file(Path(job.lake.path("accepted")), committed)
    source_files = data_files(Path(job.lake.root))
    target = f"{tmp_path}/compacted"

    compacted = compact_events(job.lake.read("accepted"), target)
    assert_same_rows(compacted.drop("event_day"), committed)
    expected_stats = [
        ("2023-12-31", 3, 3, 1, 1),
        ("2024-01-01", 120, 120, 1, 1),
        ("unknown", 3, 3, 0, 1),
    ]
    assert collect_sorted(describe_days(compacted)) == expected_stats
    split_stats = collect_sorted(
        describe_days(
            compact_events(job.lake.read("accepted"), target, rows_per_file=20)
        )
    )
    assert [(day.records, day.data_files) for day in split_stats] == [
        (3, 1),
        (120, 6),
        (3, 1),
    ]
    assert data_files(Path(job.lake.root)) == source_files

    compacted_files = data_files(Path(target))
    job.log(payload(FIX._replace(second=86_400)))
    job.run("lenient")
    assert (
        compact_events(job.lake.read("accepted"), target, rows_per_file=20).count()
        == 127
    )
    assert compacted_files.items() < data_files(Path(target)).items()


def test_publisher_resumes_without_duplicates_and_reports_skipped_messages(
    spark, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/log")
    root = f"{tmp_path}/job"
    for second in (0, 1):
        messages = (
            message(FIX),
            '{"error": "Too many requests"}',
            message(FIX, MessageType="ShipStaticData"),
        )
        append_parquet_file(
            tmp_path / "feed",
            make_arrow_table(
                FEED_ARROW_SCHEMA, ((at(second), text) for text in messages)
            ),
        )
        drain(
            start_feed_publisher(
                read_feed_stream(spark, f"{tmp_path}/feed"),
                topic,
                root,
                trigger=AVAILABLE_NOW_TRIGGER,
            )
        )
    delete_last_commit(root)
    drain(
        start_feed_publisher(
            read_feed_stream(spark, f"{tmp_path}/feed"),
            topic,
            root,
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )

    assert [
        row.base_date_time
        for row in collect_sorted(parse_published_events(topic.read(spark)))
    ] == [str(at(0)), str(at(1))]
    skipped = (
        skipped_messages_table(spark, root)
        .read()
        .groupBy("message_type", "error")
        .sum("messages")
    )
    assert collect_sorted(skipped) == [
        ("(none)", '"Too many requests"', 2),
        ("ShipStaticData", None, 2),
    ]
