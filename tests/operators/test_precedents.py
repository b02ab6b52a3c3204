"""Tests that the precedent search matches brute force at a fraction of the cost. All tracks are synthetic."""

import itertools
import math
import random

import pyarrow as pa
import pytest

from tests.support.geometry import km_between, offset
from tests.support.rows import Fix, make_fixes_df
from wakeline.kernels import passages
from wakeline.operators import gap_routes
from wakeline.operators.anomalies import find_gaps_under_way

SEARCH_PARAMS = passages.SearchParams(
    radius_km=6371.0, cells_per_degree=8, visit_km=20.0, miss_cost=3.0
)
SIDES = ("start", "end")


def reference_grid_cell(longitude, latitude):
    return (
        math.floor((latitude + 90) * 8) * 2880
        + math.floor((longitude + 180) * 8) % 2880
    )


def random_walk(rng, centre):
    east = rng.gauss(0, 4)
    north = rng.gauss(0, 4)
    course = rng.uniform(0, math.tau)
    for _ in range(20):
        yield offset(centre, east, north)
        course += rng.gauss(0, 0.4)
        east = east + 2 * math.sin(course)
        north = north + 2 * math.cos(course)


def make_passes(mmsi, segment_no, track):
    visits = {}
    for n, (longitude, latitude) in enumerate(track):
        sample = {
            "log_km": 2.0 * n,
            "fix_time": 100 * segment_no + n,
            "longitude": longitude,
            "latitude": latitude,
        }
        visits.setdefault(
            (reference_grid_cell(longitude, latitude), n // 10), []
        ).append(sample)
    track = {"other": mmsi, "segment_no": segment_no}
    return [
        {**track, "cell": cell, "visit": visit, "samples": samples}
        for (cell, visit), samples in visits.items()
    ]


def make_gap(mmsi, start_time, *endpoints):
    gap = {
        "mmsi": mmsi,
        "start_time": start_time,
        "longest_km": 2 * km_between(*endpoints),
        "miss_km": km_between(*endpoints) / 4,
    }
    for side, (x, y) in zip(SIDES, endpoints):
        cells = [
            reference_grid_cell(x + east / 16, y + north / 16)
            for east in (-1, 1)
            for north in (-1, 1)
        ]
        gap |= {f"{side}_longitude": x, f"{side}_latitude": y, f"{side}_cells": cells}
    return gap


def search(gaps, passes):
    return passages.find_best_passages(
        pa.Table.from_pylist(gaps), pa.Table.from_pylist(passes), SEARCH_PARAMS
    ).to_pylist()


def brute_force_passages(gap, passes):
    def find_nearest_samples(side):
        endpoint = gap[f"{side}_longitude"], gap[f"{side}_latitude"]
        for visit in passes:
            if visit["cell"] in gap[f"{side}_cells"] and visit["other"] != gap["mmsi"]:
                distances = (
                    (
                        km_between((sample["longitude"], sample["latitude"]), endpoint),
                        sample["log_km"],
                    )
                    for sample in visit["samples"]
                )
                yield (visit["other"], visit["segment_no"]), *min(distances)

    for (start_track, start_error, start_km), (
        end_track,
        end_error,
        end_km,
    ) in itertools.product(*map(find_nearest_samples, SIDES)):
        if (
            start_track == end_track
            and 0 < end_km - start_km <= gap["longest_km"]
            and start_error + end_error <= gap["miss_km"]
        ):
            yield end_km - start_km + 3 * (start_error + end_error), start_track[
                0
            ], start_km, end_km


@pytest.mark.parametrize("centre", [(0.0, 0.0), (179.99, 40.0), (20.0, 85.0)])
@pytest.mark.parametrize("at_once", [300, 1_000_000])
def test_search_matches_brute_force(monkeypatch, centre, at_once):
    monkeypatch.setattr(passages, "PASSAGES_AT_ONCE", at_once)
    monkeypatch.setattr(passages, "BOXES_AT_ONCE", at_once)
    rng = random.Random(1)
    tracks = [list(random_walk(rng, centre)) for _ in range(150)]
    passes = [
        visit
        for n, track in enumerate(tracks + tracks[:20])
        for visit in make_passes(n % 40, n // 40, track)
    ]
    gaps = [
        make_gap(n % 40, n, track[1], track[rng.randrange(2, 20)])
        for n, track in enumerate(tracks)
    ]
    expected = {
        gap["start_time"]: min(matches)[1:]
        for gap in gaps
        if (matches := list(brute_force_passages(gap, passes)))
    }
    actual = {
        match["start_time"]: (
            match["other"],
            *(match[side]["log_km"] for side in SIDES),
        )
        for match in search(gaps, passes)
    }
    assert actual == expected and 20 < len(actual) < len(gaps)


def test_search_cost_scales_sublinearly_with_traffic_on_dogleg_lane(monkeypatch):
    rng = random.Random(2)
    candidate_counts = []
    original_try = passages._PassageSearch._try

    def counting_try(self, gap, candidates):
        candidate_counts[-1] += len(gap)
        original_try(self, gap, candidates)

    def make_dogleg_track():
        east, north = rng.gauss(0, 1), rng.gauss(0, 1)
        return [
            offset((5.0, 5.0), east + 1.6 * n, north + 1.2 * abs(n - 7))
            for n in range(15)
        ]

    monkeypatch.setattr(passages._PassageSearch, "_try", counting_try)
    gaps = [make_gap(-1, n, *make_dogleg_track()[1::12]) for n in range(50)]
    for num_vessels in (200, 3_200):
        candidate_counts.append(0)
        assert len(
            search(
                gaps,
                [
                    visit
                    for n in range(num_vessels)
                    for visit in make_passes(n, 1, make_dogleg_track())
                ],
            )
        ) == len(gaps)
    assert candidate_counts[1] < 3 * candidate_counts[0]


def most_rows(plan):
    """Return the maximum output row count of any node in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return most_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return most_rows(plan.plan())
    row_metric = plan.metrics().get("numOutputRows")
    children = map(plan.children().apply, range(plan.children().size()))
    return max(
        [
            row_metric.get().value() if row_metric.isDefined() else 0,
            *map(most_rows, children),
        ]
    )


def test_search_avoids_cross_join_of_gaps_and_vessels_on_same_lane(spark, monkeypatch):
    num_vessels = 200
    captured_dfs = []
    original_precedents = gap_routes._precedents
    monkeypatch.setattr(gap_routes, "PAIR_SHARD_ROWS", 2)
    monkeypatch.setattr(
        gap_routes,
        "_precedents",
        lambda *args: captured_dfs.append(original_precedents(*args))
        or captured_dfs[0],
    )
    track_fixes = [
        Fix(mmsi, 1200 * n, 0.06 + n / 10, 0.03 + mmsi / 10_000)
        for mmsi in range(num_vessels)
        for n in range(11)
    ]
    gap_endpoints = [
        fix._replace(mmsi=fix.mmsi + num_vessels)
        for fix in track_fixes
        if fix.second in (0, 12_000)
    ]
    fixes_df = make_fixes_df(spark, track_fixes + gap_endpoints)
    gap_routes.impute_routes(find_gaps_under_way(fixes_df), fixes_df)
    assert {gap.mmsi: gap.other for gap in captured_dfs[0].collect()} == {
        mmsi + num_vessels: mmsi for mmsi in range(num_vessels)
    }
    assert (
        most_rows(captured_dfs[0]._jdf.queryExecution().executedPlan())
        < 30 * num_vessels
    )


def test_finds_reporting_gaps_with_arbitrary_start_and_end_times(spark):
    rng = random.Random(3)
    seconds = itertools.accumulate(
        rng.choice([1, 60, 600, 3_000, 7_199, 7_200, 7_201, 90_000]) for _ in range(300)
    )
    fixes = [
        Fix(1, second, n / 100, 0.0)._replace(sog=rng.choice([None, 0, 5]))
        for n, second in enumerate(seconds)
    ]
    legs = itertools.pairwise(fixes)
    expected = [
        (a.longitude, b.longitude)
        for a, b in legs
        if a.sog and b.second - a.second > 7_200
    ]
    actual = find_gaps_under_way(make_fixes_df(spark, fixes)).select(
        "start_longitude", "end_longitude"
    )
    assert sorted(actual.collect()) == expected
