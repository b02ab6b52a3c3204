"""Tests for late and out-of-order record metrics in the event log."""

from tests.support.rows import at, collect_sorted
from wakeline.operators.log_health import compute_lateness
from wakeline.sources.tables import create_small_df


def test_events_with_same_log_timestamp_are_not_mutually_out_of_order(spark):
    log_and_event_times = [
        (700, 100),
        (700, 99),
        (700, 701),
        (800, 700),
        (800, 700),
        (800, 701),
    ]
    rows = (
        ("ais-events", 0, 1, at(log_time), at(event_time))
        for log_time, event_time in log_and_event_times
    )
    schema = "topic string, partition int, mmsi bigint, logged_at timestamp, base_date_time timestamp"
    [metrics] = collect_sorted(compute_lateness(create_small_df(spark, rows, schema)))
    assert (
        metrics.records,
        metrics.late_records,
        metrics.early_records,
        metrics.out_of_order,
    ) == (6, 1, 1, 2)
    assert (metrics.median_delay, metrics.max_delay) == (100, 601)
