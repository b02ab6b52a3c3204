"""Check that approximate and heuristic queries stay within their error bounds of a brute-force reference."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support.geometry import km_between, interpolate_position, position
from tests.support.rows import Fix, reference_rows, make_fixes_df, collect_sorted
from wakeline.operators import shapes, similarity, traffic


def reference_map_cell(fix, per_degree=1, degrees=1):
    return int(fix.longitude * per_degree // degrees), int(
        fix.latitude * per_degree // degrees
    )


@pytest.mark.parametrize("query", ["approx_distinct_vessels"])
def test_distinct_vessels(result, folder):
    vessels = defaultdict(set)
    for fix in reference_rows(folder, "track_fixes"):
        for period in (str(fix.fix_time.date()), "ALL"):
            vessels[*reference_map_cell(fix), period].add(fix.mmsi)
    actual = {row[:3]: row.vessels for row in collect_sorted(result)}
    assert actual == pytest.approx(
        {key: len(ids) for key, ids in vessels.items()}, rel=0.05, abs=2
    )


def test_high_cardinality_sketches_are_compact_and_mergeable(spark):
    fixes = make_fixes_df(
        spark,
        (
            Fix(n + day * 20_000, day * 86_400, 1, 1)
            for day in (0, 1)
            for n in range(40_000)
        ),
    )
    sketches = traffic.build_vessel_sketches(fixes)
    assert all(len(row.sketch) < 9000 for row in sketches.collect())
    assert traffic.estimate_vessels(sketches).first().vessels == pytest.approx(
        60_000, rel=0.05
    )


@pytest.mark.parametrize("query", ["approx_speed_quantiles"])
def test_speed_quantiles(result, folder):
    classes = {
        vessel.mmsi: vessel.vessel_class
        for vessel in reference_rows(folder, "vessel_registry")
    }
    speeds = defaultdict(list)
    for fix in reference_rows(folder, "track_fixes", "sog >= 0.5"):
        speeds[classes[fix.mmsi], *reference_map_cell(fix, degrees=5)].append(fix.sog)
    actual = collect_sorted(result)
    assert {row[:3]: row.fixes for row in actual} == {
        key: len(values) for key, values in speeds.items()
    }
    for row in actual:
        values = np.array(speeds[row[:3]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert estimate in values
            assert (
                np.mean(values < estimate) - 0.005
                <= quantile
                <= np.mean(values <= estimate) + 0.005
            )


@pytest.mark.parametrize("query", ["approx_heavy_senders"])
def test_heavy_senders(result, folder):
    events = reference_rows(folder, "decoded_records", "reason IS NULL")
    totals = Counter(event.logged_at.date() for event in events)
    counts = Counter((event.logged_at.date(), event.mmsi) for event in events)
    actual = collect_sorted(result)
    assert {
        key for key, count in counts.items() if count >= 0.003 * totals[key[0]]
    } <= {row[:2] for row in actual}
    for day, mmsi, records, day_records in actual:
        assert day_records == totals[day] and counts[day, mmsi] >= 0.002 * day_records
        assert abs(records - counts[day, mmsi]) <= 0.001 * day_records


def assert_similar_pairs(result, moving_fixes):
    footprints = defaultdict(set)
    for fix in moving_fixes:
        footprints[fix.mmsi].add(reference_map_cell(fix, per_degree=16))
    eligible = sorted(
        (mmsi, cells) for mmsi, cells in footprints.items() if len(cells) >= 10
    )
    pairs = (
        (a, b, len(p & q), len(p & q) / len(p | q))
        for (a, p), (b, q) in itertools.combinations(eligible, 2)
    )
    expected = {pair for pair in pairs if pair[-1] >= 0.6}
    actual = collect_sorted(result)
    assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0


@pytest.mark.parametrize("query", ["similar_routes"])
def test_similar_routes(result, folder):
    assert_similar_pairs(result, reference_rows(folder, "track_fixes", "sog >= 2"))


@pytest.mark.parametrize("shard_rows", [20, 2_000])
def test_similar_routes_among_many_vessels_on_one_lane(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(similarity, "PAIR_SHARD_ROWS", shard_rows)
    rng = random.Random(6)
    routes = [(rng.randrange(-30, 0), rng.randrange(8, 25)) for _ in range(150)] + [
        (-5, 12)
    ] * 40
    fixes = [
        Fix(mmsi, n, (x + n) / 16, -0.01)
        for mmsi, (x, length) in enumerate(routes)
        for n in range(length)
    ]
    assert_similar_pairs(similarity.similar_routes(make_fixes_df(spark, fixes)), fixes)


@pytest.mark.parametrize("query", ["port_rank"])
def test_port_ranks_satisfy_pagerank_equation(result, folder):
    flows = reference_rows(folder, "port_flow_matrix")
    ports = collect_sorted(result)
    scores = {port.port_id: port.score for port in ports}
    assert set(scores) == {node for flow in flows for node in flow[:2]} and sum(
        scores.values()
    ) == pytest.approx(1)
    teleport_mass = 0.15 + 0.85 * sum(
        port.score for port in ports if not port.voyages_out
    )
    for port in ports:
        inbound_flows = [flow for flow in flows if flow.destination_id == port.port_id]
        inbound_mass = 0.85 * sum(
            scores[flow.origin_id] * flow.share for flow in inbound_flows
        )
        assert port.score == pytest.approx(
            inbound_mass + teleport_mass / len(ports), rel=1e-9
        )
        assert port.voyages_in == sum(flow.voyages for flow in inbound_flows)
        assert port.voyages_out == sum(
            flow.voyages for flow in flows if flow.origin_id == port.port_id
        )


def interpolation_errors_km(span):
    """Return each interior fix's distance from the position interpolated by time between the span's endpoints."""
    first, *interior, last = span
    fractions = (
        (fix.fix_time - first.fix_time) / (last.fix_time - first.fix_time)
        for fix in interior
    )
    expected = (
        interpolate_position(position(first), position(last), fraction)
        for fraction in fractions
    )
    return list(map(km_between, expected, map(position, interior)))


def splits_needed(span):
    errors = interpolation_errors_km(span) if len(span) > 2 else [0]
    split_index = 1 + int(np.argmax(errors))
    return (
        0
        if max(errors) <= 0.1
        else 1
        + splits_needed(span[: split_index + 1])
        + splits_needed(span[split_index:])
    )


def assert_within_tolerance(segment, retained_keys):
    indices = [i for i, fix in enumerate(segment) if fix[:2] in retained_keys]
    assert indices[0] == 0 and indices[-1] == len(segment) - 1
    assert all(
        error <= 0.1
        for a, b in itertools.pairwise(indices)
        for error in interpolation_errors_km(segment[a : b + 1])
    )


@pytest.mark.parametrize("query", ["track_simplify"])
def test_simplified_tracks_are_compact_and_within_tolerance(result, folder):
    fixes = reference_rows(folder, "segment_fixes")
    retained = collect_sorted(result)
    assert set(retained) <= {(*fix[:2], fix.segment_no, *fix[2:4]) for fix in fixes}
    retained_keys = {fix[:2] for fix in retained}
    segments = [
        list(group)
        for _, group in itertools.groupby(fixes, lambda fix: (fix.mmsi, fix.segment_no))
    ]
    for segment in segments:
        assert_within_tolerance(segment, retained_keys)
    assert len(retained) - sum(
        min(len(segment), 2) for segment in segments
    ) <= 1.05 * sum(map(splits_needed, segments))


def test_simplification_is_unchanged_when_track_exceeds_task_size(spark):
    latitudes = (abs(n % 4000 - 2000) * (1 + n / 9e4) / 5000 for n in range(12_000))
    zigzag = [
        Fix(1, 10 * n, (n / 5000 + 359) % 360 - 180, latitude)
        for n, latitude in enumerate(latitudes)
    ]
    moored_for_40_days = [Fix(2, 600 * n, 4 + n % 7 / 1e5, 52) for n in range(5_760)]
    fixes = make_fixes_df(spark, zigzag + moored_for_40_days)
    retained = collect_sorted(shapes.simplify_tracks(fixes, fixes_per_task=4_500))
    assert retained == collect_sorted(shapes.simplify_tracks(fixes))
    assert_within_tolerance(
        collect_sorted(fixes.filter("mmsi = 1")), {fix[:2] for fix in retained}
    )
    assert sum(fix.mmsi == 2 for fix in retained) == 2 and len(retained) < 30
