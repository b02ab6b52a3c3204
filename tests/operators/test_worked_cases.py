"""Tests for report operators on small inputs with hand-calculated expected results."""

import datetime

import pytest

from tests.support.geometry import offset
from tests.support.rows import (
    Fix,
    at,
    daily_file_path,
    reference_rows,
    make_fixes_df,
    make_reports_df,
    report,
    collect_sorted,
)
from wakeline.operators import (
    anomalies,
    port_calls,
    port_network,
    quality,
    status,
    tracks,
)
from wakeline.operators.cleaning import clean_positions
from wakeline.plans.inputs import SCHEMAS
from wakeline.sources.tables import create_small_df

HOUR, DAY = 3_600, 86_400
FIRST_DAY = datetime.date(2024, 1, 1)
PASSAGE_SCHEMA = (
    "origin_id bigint, destination_id bigint, departure timestamp, arrival timestamp"
)


def clean(spark, reports):
    return clean_positions(make_reports_df(spark, reports))


def make_stationary_fixes(mmsi, km_east, first_hour, last_hour):
    seconds = range(first_hour * HOUR, last_hour * HOUR + 1, 600)
    return [Fix(mmsi, second, *offset((0, 0), km_east, 0), sog=0) for second in seconds]


def test_waiting_times_count_first_and_return_calls_as_arrivals(spark):
    stops = (20, 0, 2), (0, 3, 4), (20, 5, 8), (0, 9, 10)
    return_call_fixes = [
        fix for stop in stops for fix in make_stationary_fixes(1, *stop)
    ]
    distant_stop_fixes = make_stationary_fixes(2, 70, 0, 5) + make_stationary_fixes(
        2, 0, 8, 9
    )
    fixes_df = make_fixes_df(
        spark,
        return_call_fixes + distant_stop_fixes + make_stationary_fixes(3, 0, 1, 2),
    )
    ports_df = create_small_df(spark, [(7, 0.0, 0.0, 3.0)], SCHEMAS["ports"])
    actual = port_calls.compute_waiting_times(
        port_calls.port_calls(fixes_df, ports_df),
        tracks.vessel_stops(fixes_df),
        ports_df,
    )
    assert collect_sorted(actual) == [(7, FIRST_DAY, 4, 2, 5.0, 3.0)]


@pytest.mark.parametrize("query", ["port_waiting_times"])
def test_waiting_time_arrival_counts_match_daily_congestion(result, folder):
    assert [row[:3] for row in collect_sorted(result)] == [
        row[:3]
        for row in reference_rows(folder, "port_daily_congestion", "arrivals > 0")
    ]


def test_compares_each_complete_voyage_to_route_median(spark):
    typical_voyages = [
        (1, 1, 2, 10.0, 100.0, True),
        (2, 1, 2, 9.0, 99.0, True),
        (3, 1, 2, 8.0, 98.0, True),
    ]
    edge_cases = [(4, 1, 2, 16.0, 150.0, True), (5, 1, 2, 16.0, 151.0, True)]
    edge_cases += [(6, 2, 1, 9.0, 9.0, True), (7, 1, 2, 1.0, 1.0, False)]
    schema = "mmsi bigint, origin_id bigint, destination_id bigint, hours double, distance_km double, complete boolean"
    actual = port_calls.compare_to_route_median(
        create_small_df(spark, typical_voyages + edge_cases, schema)
    )
    assert collect_sorted(
        actual.select(
            "mmsi", "usual_hours", "usual_distance_km", "route_voyages", "kind"
        )
    ) == [
        *(
            (mmsi, 10, 100, 5, kind)
            for mmsi, kind in enumerate(
                ("usual", "usual", "usual", "delay", "detour"), 1
            )
        ),
        (6, 9, 9, 1, "thin_route"),
    ]


def test_status_conflicts_flag_constant_status_as_stuck(spark):
    status_rows = [
        (1, 9.0, "5"),
        (1, 0.1, "5"),
        (1, 1.0, "5"),
        (2, 0.0, "0"),
        (2, 0.0, "1"),
    ]
    status_rows += [(3, 9.0, "0"), (3, 102.3, "5")]
    reports = (
        report(Fix(mmsi, n, 0, 0, sog), status=code)
        for n, (mmsi, sog, code) in enumerate(status_rows)
    )
    assert collect_sorted(status.detect_status_conflicts(clean(spark, reports))) == [
        (1, FIRST_DAY, 3, 1, 0, True),
        (2, FIRST_DAY, 2, 0, 1, False),
    ]


def test_counts_late_reports_by_event_date(spark):
    path = daily_file_path("2024-01-03")
    reports = (
        report(Fix(mmsi, second, 0, 0), file_path=path)
        for mmsi, second in ((1, 0), (1, DAY - 1), (2, 2 * DAY))
    )
    assert collect_sorted(quality.compute_file_lateness(clean(spark, reports))) == [
        (path, FIRST_DAY, 2, 2, 1),
        (path, datetime.date(2024, 1, 3), 0, 1, 1),
    ]


def test_sensor_check_flags_overreported_speed_and_heading_bias(spark):
    readings = {1: (6.0, 90.0, 90.0), 2: (12.0, 90.0, 90.0), 3: (6.0, 90.0, 135.0)}
    six_knot_fixes = (
        Fix(mmsi, 600 * n, *offset((0, 0), 1.852 * n, 0), *readings[mmsi])
        for mmsi in readings
        for n in range(31)
    )
    actual = collect_sorted(
        anomalies.check_sensor_consistency(make_fixes_df(spark, six_knot_fixes))
    )
    expected = [
        (1, 30, 1, 0, 0, False),
        (2, 30, 2, 0, 0, True),
        (3, 30, 1, 0, 45, True),
    ]
    assert [tuple(row) for row in actual] == [
        pytest.approx(row, abs=1e-3) for row in expected
    ]


def test_fishing_effort_counts_only_declared_fishing_inside_zone(spark):
    ring = [
        {"longitude": x, "latitude": y}
        for x, y in ((0.015, -1), (0.055, -1), (0.055, 1), (0.015, 1))
    ]
    zones_df = create_small_df(
        spark, [(9, "protected", None, ring)], SCHEMAS["sea_zones"]
    )
    track = [Fix(1, 900 * n, n / 100, 0) for n in range(8)]
    actual = status.compute_zone_fishing_effort(
        make_fixes_df(spark, track), make_fixes_df(spark, track[:5]), zones_df
    )
    assert collect_sorted(actual) == [(9, 1, FIRST_DAY, 3, at(1800), at(3600), 0.75)]


def test_earliest_arrivals_use_best_connection_with_bounded_jobs_per_hop(spark):
    schedule = [
        (1, 2, 0, 5),
        (2, 3, 4, 6),
        (2, 3, 5, 30),
        (2, 3, 7, 9),
        (3, 4, 9, 12),
        (1, 4, 0, 13),
        (4, 1, 50, 60),
    ]
    passages_df = create_small_df(
        spark,
        ((a, b, at(start * HOUR), at(end * HOUR)) for a, b, start, end in schedule),
        PASSAGE_SCHEMA,
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "reach")
    arrivals_df = port_network.compute_earliest_arrivals(passages_df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted(arrivals_df.filter("origin_id = 1")) == [
        (1, 2, at(5 * HOUR), True),
        (1, 3, at(9 * HOUR), False),
        (1, 4, at(12 * HOUR), False),
    ]
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("reach")) <= 5 + 3 * 4
    )
