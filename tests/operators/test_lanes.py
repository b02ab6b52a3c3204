"""Tests for the lane network and for gap route imputation, evaluated against held-out tracks."""

import itertools
from statistics import mean, median

import pytest

from tests.support.geometry import km_between, offset, interpolate_position, position
from tests.support.rows import (
    BASE_TIME,
    Fix,
    as_fix,
    reference_rows,
    make_fixes_df,
    collect_sorted,
)
from wakeline.operators.anomalies import find_gaps_under_way
from wakeline.operators.gap_routes import impute_routes
from wakeline.operators.lanes import build_lane_network
from wakeline.plans.inputs import SCHEMAS
from wakeline.sources.tables import create_small_df

CAPE = (179.9, 40.0)
PASSAGE_SECONDS = 24_000


def cape_route_position(elapsed_seconds):
    """Return the position along a route that runs north-east to a cape near the antimeridian, then south-east."""
    east_km = 100 * elapsed_seconds / PASSAGE_SECONDS - 50
    return offset(CAPE, east_km, -abs(east_km))


def make_route_fixes(mmsi, unheard=()):
    return [
        Fix(mmsi, s, *cape_route_position(s))
        for s in range(0, PASSAGE_SECONDS + 1, 600)
        if s not in unheard
    ]


def network(spark, fixes):
    ports = [
        (1, *cape_route_position(0), 4.0),
        (2, *cape_route_position(PASSAGE_SECONDS), 4.0),
    ]
    return build_lane_network(
        make_fixes_df(spark, fixes), create_small_df(spark, ports, SCHEMAS["ports"])
    )


def impute_paths(spark, fixes):
    return collect_sorted(
        impute_routes(
            find_gaps_under_way(make_fixes_df(spark, fixes)),
            make_fixes_df(spark, fixes),
        )
    )


def group_by_gap(points_df):
    """Group path points by (mmsi, start time, end time)."""
    return {
        gap_key: list(path)
        for gap_key, path in itertools.groupby(
            collect_sorted(points_df), lambda point: point[:3]
        )
    }


def test_lanes_connect_origin_and_destination_ports(spark):
    lanes = collect_sorted(
        network(
            spark,
            [
                *make_route_fixes(1),
                *make_route_fixes(2),
                Fix(3, 0, 0, 0),
                Fix(3, 60, 50, 50),
            ],
        )
    )
    lane_by_start = {lane.from_waypoint: lane for lane in lanes}
    [start] = set(lane_by_start) - {lane.to_waypoint for lane in lanes}
    route = [lane_by_start[start]]
    while route[-1].to_waypoint in lane_by_start:
        route.append(lane_by_start[route[-1].to_waypoint])
    assert len(route) == len(lanes) and (
        route[0].from_port_id,
        route[-1].to_port_id,
    ) == (1, 2)
    assert sum(lane.length_km for lane in route) == pytest.approx(141.4, rel=0.05)
    assert sum(lane.travel_hours for lane in route) == pytest.approx(
        PASSAGE_SECONDS / 3600, rel=0.05
    )
    assert {(lane.vessels, lane.lane_class) for lane in lanes} == {(2, "regular")}


def test_merges_unbranched_links_into_one_lane_including_first_link(spark):
    outbound_fixes = [Fix(1, 600 * n, 0.031 + n / 20, 0.01) for n in range(20)]
    return_fixes = [Fix(2, -fix.second, fix.longitude, 0.01) for fix in outbound_fixes]
    (lane,) = collect_sorted(network(spark, outbound_fixes))
    assert lane.from_longitude == pytest.approx(0.031) and len(lane.via) == 30
    outbound_lane, return_lane = collect_sorted(
        network(spark, outbound_fixes + return_fixes)
    )
    assert outbound_lane.via == return_lane.via[::-1]


def test_imputed_route_follows_dogleg_spanning_twenty_degrees(spark):
    full_track = [Fix(1, 1800 * n, n / 10, 10 - abs(n - 100) / 10) for n in range(201)]
    path = impute_paths(
        spark,
        [
            *full_track,
            *(fix._replace(mmsi=2) for fix in (full_track[0], full_track[-1])),
        ],
    )
    assert min(km_between(position(point), (10, 10)) for point in path) < 1


def test_finds_single_precedent_in_dense_traffic(spark, nothing_is_small):
    local_traffic = [
        fix._replace(sog=0)
        for mmsi in range(10, 40)
        for fix in make_route_fixes(mmsi, unheard=range(4000, 20_000))
    ]
    assert {
        point.method
        for point in impute_paths(
            spark,
            make_route_fixes(1)
            + make_route_fixes(2, unheard=range(3001, 21_000))
            + local_traffic,
        )
    } == {"lanes"}


def test_selects_best_precedent_in_dense_traffic(spark):
    straight_track = [Fix(1, 1200 * n, 0.06 + n / 10, 0.06) for n in range(11)]
    endpoints = straight_track[0], straight_track[-1]
    detour_track = [
        fix._replace(latitude=0.06 + min(n, 10 - n) / 20)
        for n, fix in enumerate(straight_track)
    ]
    detour_fixes = [
        fix._replace(mmsi=mmsi) for mmsi in range(10, 50) for fix in detour_track
    ]
    moored_fixes = [
        endpoints[mmsi % 2]._replace(mmsi=mmsi, sog=0) for mmsi in range(100, 3_500)
    ]
    path = impute_paths(
        spark,
        [
            *straight_track,
            *(fix._replace(mmsi=2) for fix in endpoints),
            *detour_fixes,
            *moored_fixes,
        ],
    )
    assert {(point.mmsi, point.method) for point in path} == {(2, "lanes")}
    assert max(abs(point.latitude - 0.06) for point in path) < 1e-6


def test_imputes_held_out_passage_from_other_vessels_lanes(spark):
    path = impute_paths(
        spark, make_route_fixes(1) + make_route_fixes(2, unheard=range(3001, 21_000))
    )
    assert {point.method for point in path} == {"lanes"}
    for point in path:
        true_position = cape_route_position((point.estimated_time - BASE_TIME).seconds)
        assert km_between(position(point), true_position) < 3


def test_imputation_outperforms_straight_line_on_held_out_voyages(spark, sample):
    voyages = {
        voyage.mmsi: voyage
        for voyage in reference_rows(sample, "port_voyages", "complete AND hours > 2")
    }
    fixes = reference_rows(sample, "track_fixes")
    held_out = {
        fix
        for fix in fixes
        if (v := voyages.get(fix.mmsi)) and v.departure < fix.fix_time < v.arrival
    }
    observed_df = make_fixes_df(
        spark, (as_fix(fix) for fix in fixes if fix not in held_out)
    )
    paths_by_gap = group_by_gap(
        impute_routes(find_gaps_under_way(observed_df), observed_df)
    )

    def compute_error_km(fix, path):
        a, b = next(
            segment
            for segment in itertools.pairwise(path)
            if segment[1].estimated_time > fix.fix_time
        )
        fraction = (fix.fix_time - a.estimated_time) / (
            b.estimated_time - a.estimated_time
        )
        return km_between(
            interpolate_position(position(a), position(b), fraction), position(fix)
        )

    cases = [
        (fix, path)
        for fix in held_out
        if (path := paths_by_gap.get(voyages[fix.mmsi][:3]))
    ]
    lane_cases = [(fix, path) for fix, path in cases if path[0].method == "lanes"]
    assert len(lane_cases) > 100
    for aggregate, subset, max_error_ratio in (
        (median, lane_cases, 0.7),
        (mean, cases, 0.9),
    ):
        baseline_error = aggregate(
            compute_error_km(fix, [path[0], path[-1]]) for fix, path in subset
        )
        assert (
            aggregate(compute_error_km(fix, path) for fix, path in subset)
            < max_error_ratio * baseline_error
        )


def test_imputation_excludes_own_lanes_and_flags_impossible_jumps(spark):
    repeat_voyage = [
        fix._replace(second=fix.second + 25_000)
        for fix in make_route_fixes(1, unheard=range(3001, 21_000))
    ]
    actual = impute_paths(
        spark,
        [*make_route_fixes(1), *repeat_voyage, Fix(2, 0, 0, 0), Fix(2, 8000, 100, 50)],
    )
    assert {(point.mmsi, point.method) for point in actual} == {
        (1, "direct"),
        (2, "impossible"),
    }


@pytest.mark.parametrize("query", ["shipping_lane_network"])
def test_lanes_have_short_links_and_consistent_waypoints(result, folder):
    lanes = collect_sorted(result)
    waypoints = {endpoint for lane in lanes for endpoint in (lane[:4], lane[4:8])}
    assert len(waypoints) == len({waypoint[0] for waypoint in waypoints})
    assert (
        len(lanes)
        == len(
            {(lane.from_waypoint, lane.to_waypoint, str(lane.via)) for lane in lanes}
        )
        > 0
    )
    for lane in lanes:
        polyline = [
            lane[1:3],
            *(tuple(via_point.values()) for via_point in lane.via),
            lane[5:7],
        ]
        link_lengths = [km_between(*link) for link in itertools.pairwise(polyline)]
        assert (
            max(link_lengths) < 10
            and 0 < lane.length_km == pytest.approx(sum(link_lengths))
            and lane.transits >= lane.vessels > 0
        )


@pytest.mark.parametrize("query", ["gap_route_imputation"])
def test_every_gap_has_time_ordered_path_between_its_endpoints(result, folder):
    paths_by_gap = group_by_gap(result)
    assert list(paths_by_gap) == [
        gap[:3] for gap in reference_rows(folder, "reporting_gaps")
    ]
    positions = {
        fix[:2]: position(fix) for fix in reference_rows(folder, "track_fixes")
    }
    for (mmsi, start, end), path in paths_by_gap.items():
        assert [path[0][4:7], path[-1][4:7]] == [
            (time, *positions[mmsi, time]) for time in (start, end)
        ]
        assert all(
            a.estimated_time <= b.estimated_time for a, b in itertools.pairwise(path)
        )
