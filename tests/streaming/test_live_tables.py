"""Check that live tables converge to the same state regardless of batching, event order, restarts and replays."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_sql, run_sql
from tests.support.rows import (
    Fix,
    append_parquet_file,
    at,
    data_files,
    make_log_table,
    payload,
    collect_sorted,
)
from tests.support.streams import delete_last_commit
from wakeline.plans.definitions import build_definition_sql
from wakeline.plans.inputs import Inputs
from wakeline.sources.tables import PartitionedTable
from wakeline.sources.topics import FolderTopic, read_feed_stream
from wakeline.streaming import live_fixes, live_views, monitors
from wakeline.streaming.feed_match import feed_match_table, start_feed_match
from wakeline.streaming.runner import AVAILABLE_NOW_TRIGGER, drain

DAY = 86_400
VIEWS = {
    "stream_window_traffic": live_views.WindowTraffic,
    "stream_track_sessions": live_views.TrackSessions,
    "stream_silence_alerts": live_views.SilenceAlerts,
    "stream_proximity_alerts": live_views.ProximityAlerts,
}
TABLES = {
    "stream_live_fixes": live_fixes.live_fix_table,
    "stream_latest_position": live_fixes.latest_position_table,
    "stream_reject_rates": monitors.reject_rate_table,
    "stream_feed_log_match": feed_match_table,
}


def read_log_stream(spark, root):
    return FolderTopic(f"{root}/log").read_stream(
        spark, "earliest", f"{root}/checkpoints"
    )


def split_into_batches(table, time_col, seed):
    """Split rows into earlier and later halves, holding back a random sample of both as a third, late batch."""
    rng, table = random.Random(seed), table.sort_by(time_col)
    assignments = [
        2 if rng.random() < 0.15 else 2 * i // len(table) for i in range(len(table))
    ]
    return [
        table.filter([assigned_id == batch_id for assigned_id in assignments])
        for batch_id in range(3)
    ]


@pytest.fixture(scope="module")
def tables(spark, odd, tmp_path_factory):
    """Return all live tables after three single-batch runs and a fourth run that replays the last batch."""
    folder = tmp_path_factory.mktemp("live")
    root = str(folder)
    views = {name: view_cls(spark, root) for name, view_cls in VIEWS.items()}
    zones = Inputs(spark, odd).table("sea_zones")
    views["stream_geofence_transitions"] = live_views.GeofenceTransitions(
        spark, root, zones
    )

    def run_streams():
        records = read_log_stream(spark, root)
        drain(
            live_fixes.start_live_fixes(
                records, root, list(views.values()), AVAILABLE_NOW_TRIGGER
            ),
            live_fixes.start_latest_positions(records, root, AVAILABLE_NOW_TRIGGER),
            monitors.start_reject_rates(records, root, AVAILABLE_NOW_TRIGGER),
            start_feed_match(
                read_feed_stream(spark, f"{root}/feed"),
                records,
                root,
                AVAILABLE_NOW_TRIGGER,
            ),
        )

    log_batches = split_into_batches(
        pq.read_table(f"{odd}/event_log.parquet"), "logged_at", 1
    )
    feed_batches = split_into_batches(
        pq.read_table(f"{odd}/feed_messages.parquet"), "received_at", 2
    )
    for log_batch, feed_batch in zip(log_batches, reversed(feed_batches), strict=True):
        append_parquet_file(folder / "log", log_batch)
        append_parquet_file(folder / "feed", feed_batch)
        run_streams()
    delete_last_commit(root)
    run_streams()
    return {name: view.table for name, view in views.items()} | {
        name: get_table(spark, root) for name, get_table in TABLES.items()
    }


@pytest.mark.parametrize("name", [*VIEWS, "stream_geofence_transitions", *TABLES])
def test_results_are_independent_of_batching(tables, odd, name):
    columns = run_sql(odd, build_definition_sql(name)).column_names
    assert_matches_sql(
        tables[name].read().select(columns), odd, build_definition_sql(name)
    )


def test_late_events_merge_sessions_and_retract_alert_without_rewriting_other_days(
    spark, tmp_path
):
    sessions = live_views.TrackSessions(spark, str(tmp_path))
    silences = live_views.SilenceAlerts(spark, str(tmp_path))

    def ingest_fixes(fixes, first_offset):
        append_parquet_file(
            tmp_path / "log", make_log_table(map(payload, fixes), first_offset)
        )
        records = read_log_stream(spark, tmp_path)
        drain(
            live_fixes.start_live_fixes(
                records, str(tmp_path), [sessions, silences], AVAILABLE_NOW_TRIGGER
            )
        )
        return (
            [row[1:3] for row in collect_sorted(view.table.read().filter("mmsi = 1"))]
            for view in (sessions, silences)
        )

    session_bounds, alerts = ingest_fixes(
        [Fix(1, -2000, 0, 0), Fix(1, 2000, 0, 0), Fix(2, -9 * DAY, 0, 0)], 2000
    )
    assert session_bounds == [(at(-2000), at(-2000)), (at(2000), at(2000))]
    assert alerts == [(at(-2000), at(2000))]
    other_day_files = {
        path: mtime
        for path, mtime in data_files(tmp_path).items()
        if "2023-12-23" in str(path)
    }

    session_bounds, alerts = ingest_fixes([Fix(1, -700, 0, 0), Fix(1, 700, 0, 0)], 6000)
    assert session_bounds == [(at(-2000), at(2000))]
    assert alerts == [(at(2000), None)]
    assert other_day_files and other_day_files.items() < data_files(tmp_path).items()


def test_view_catches_up_after_missed_run(spark, tmp_path):
    traffic = live_views.WindowTraffic(spark, str(tmp_path))
    for day, views in enumerate(([traffic], [], [traffic])):
        append_parquet_file(
            tmp_path / "log", make_log_table([payload(Fix(1, day * DAY, 0, 0))], day)
        )
        drain(
            live_fixes.start_live_fixes(
                read_log_stream(spark, tmp_path),
                str(tmp_path),
                views,
                AVAILABLE_NOW_TRIGGER,
            )
        )
    assert traffic.table.read().count() == 3 * 4


def test_heavy_senders_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    ids = [*range(1000, 31_000), *[1] * 9000, *[2] * 120, *[3] * 75]
    random.Random(3).shuffle(ids)
    for start in (0, len(ids) // 2):
        batch = ids[start:] if start else ids[: len(ids) // 2]
        append_parquet_file(
            tmp_path / "log",
            make_log_table((payload(Fix(mmsi, 0, 0, 0)) for mmsi in batch), start),
        )
        drain(
            monitors.start_heavy_senders(
                read_log_stream(spark, tmp_path), str(tmp_path), AVAILABLE_NOW_TRIGGER
            )
        )
    actual = collect_sorted(monitors.heavy_sender_table(spark, str(tmp_path)).read())
    counts = Counter(ids)
    assert [(row.mmsi, row.day_records) for row in actual] == [
        (1, len(ids)),
        (2, len(ids)),
    ]
    assert all(
        abs(row.records - counts[row.mmsi]) <= 0.001 * len(ids) for row in actual
    )


def test_files_accessed_per_batch_do_not_grow_with_history(
    spark, odd, tmp_path, monkeypatch
):
    original_read = PartitionedTable.read
    files_read = set()

    def read_and_track_files(table, partitions=None):
        df = original_read(table, partitions)
        files_read.update(df.inputFiles())
        return df

    def count_accessed_files(days):
        folder = tmp_path / str(days)
        root = f"{tmp_path}/{days}"
        views = [view_cls(spark, root) for view_cls in VIEWS.values()]
        views.append(
            live_views.GeofenceTransitions(
                spark, root, Inputs(spark, odd).table("sea_zones")
            )
        )
        history = [
            Fix(mmsi, 600 * n - day * DAY, 0, 0)
            for mmsi in (1, 2)
            for day in range(days)
            for n in range(3)
        ]
        for first_offset, fixes in (
            (0, history),
            (1000, [Fix(1 + n % 2, 1300 + n, 0, n / 100) for n in range(20)]),
        ):
            files_read.clear()
            files_before = data_files(folder)
            append_parquet_file(
                folder / "log", make_log_table(map(payload, fixes), first_offset)
            )
            drain(
                live_fixes.start_live_fixes(
                    read_log_stream(spark, root), root, views, AVAILABLE_NOW_TRIGGER
                )
            )
        return len(files_read), len(data_files(folder).keys() - files_before.keys())

    monkeypatch.setattr(PartitionedTable, "read", read_and_track_files)
    assert count_accessed_files(60) == count_accessed_files(2)
