"""Tests for splitting shared MMSIs by transmitter, evaluated against ground truth. All vessels are synthetic."""

from collections import Counter, defaultdict

import pytest

from tests.support.geometry import offset
from tests.support.rows import (
    Fix,
    as_fix,
    reference_rows,
    make_reports_df,
    report,
    collect_sorted,
)
from wakeline.operators.cleaning import clean_positions
from wakeline.operators.transmitters import split_shared_ids

SHARED_MMSI = 999_999_999


def make_eastbound_reports(start, mmsi=SHARED_MMSI, **identity):
    return [
        report(Fix(mmsi, 360 * n, *offset(start, 1.852 * n, 0)), **identity)
        for n in range(30)
    ]


def split(spark, reports):
    return collect_sorted(
        split_shared_ids(clean_positions(make_reports_df(spark, reports)))
    )


@pytest.mark.parametrize(
    ("signs", "basis"),
    [("ABC", "signature"), ("AAA", "movement"), ([None] * 3, "movement")],
)
def test_separates_transmitters_with_identical_timestamps(spark, signs, basis):
    starts = ((179.8, 10), (0, 0), (20, 40))
    reports = [
        row
        for start, call_sign in zip(starts, signs, strict=True)
        for row in make_eastbound_reports(start, call_sign=call_sign)
    ]
    actual = split(
        spark, reports + reports[:5] + make_eastbound_reports((5, 5), mmsi=211_000_001)
    )
    track_counts = Counter(
        (row.mmsi, row.transmitter_id, round(row.latitude), row.basis) for row in actual
    )
    assert (
        list(track_counts.values()) == [30] * 3
        and len({track[1] for track in track_counts}) == 3
    )
    assert {(track[0], track[3]) for track in track_counts} == {(SHARED_MMSI, basis)}


def test_assigns_reports_without_identity_to_track_by_position(spark):
    reports = make_eastbound_reports((0, 0), call_sign="A") + make_eastbound_reports(
        (20, 40), vessel_name="B"
    )
    for row in reports[::7]:
        row.update(call_sign=None, vessel_name=None)
    actual = Counter(
        (row.signature, round(row.latitude)) for row in split(spark, reports)
    )
    assert actual == {("A", 0): 30, ("B", 40): 30}


def test_recovers_sample_tracks_by_movement_after_masking_mmsis(spark, sample):
    fixes = reference_rows(sample, "track_fixes", f"mmsi <> {SHARED_MMSI}")
    masked_fixes = (as_fix(fix)._replace(mmsi=SHARED_MMSI) for fix in fixes)
    true_mmsi_by_fix = {fix[1:4]: fix.mmsi for fix in fixes}
    counts_by_transmitter = defaultdict(Counter)
    for row in split(spark, map(report, masked_fixes)):
        counts_by_transmitter[row.transmitter_id][true_mmsi_by_fix[row[2:5]]] += 1
    assert sum(
        max(mmsi_counts.values()) for mmsi_counts in counts_by_transmitter.values()
    ) >= 0.9 * len(true_mmsi_by_fix)
    assert len(counts_by_transmitter) <= 2 * len(
        reference_rows(sample, "track_segments", f"mmsi <> {SHARED_MMSI}")
    )


@pytest.mark.parametrize("query", ["shared_identity_split"])
def test_assigns_each_shared_mmsi_position_exactly_once(result, folder):
    shared_mmsis = {
        row.mmsi for row in reference_rows(folder, "shared_identity_detection")
    }
    valid_condition = (
        "report_time IS NOT NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90"
    )
    valid_reports = reference_rows(folder, "clean_reports", valid_condition)
    expected = {
        (row.mmsi, row.report_time, row.longitude, row.latitude)
        for row in valid_reports
        if row.mmsi in shared_mmsis
    }
    actual = result.select(["mmsi", "fix_time", "longitude", "latitude"])
    assert collect_sorted(actual) == sorted(expected)
