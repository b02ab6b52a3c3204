"""Test casting and cleaning of raw position reports, and deduplication into position fixes."""

import math

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import Fix, at, make_reports_df, report, collect_sorted
from wakeline.operators.cleaning import (
    cast_positions,
    clean_positions,
    build_cleaning_report,
)
from wakeline.operators.fixes import track_fixes
from wakeline.operators.quality import repair_rollovers
from wakeline.plans.inputs import Inputs
from wakeline.schemas import MEASURE_COLUMNS

FIX = Fix(211_000_001, 0, 10.0, 54.0)


def test_removes_only_rows_without_id_or_position(spark):
    valid_cases = [
        {},
        {},
        {"sog": "fast", "cog": None},
        {"longitude": "181", "latitude": "91"},
        {"longitude": "NaN"},
    ]
    invalid_cases = [
        {"mmsi": None},
        {"mmsi": "abc"},
        {"longitude": ""},
        {"latitude": "north"},
    ]
    raw_df = make_reports_df(
        spark, (report(FIX, **fields) for fields in valid_cases + invalid_cases)
    )
    clean_rows = collect_sorted(clean_positions(raw_df))
    assert (
        len(clean_rows) == 5
        and sum(math.isnan(row.longitude) for row in clean_rows) == 1
    )
    assert collect_sorted(build_cleaning_report(raw_df)) == [
        ("ALL", 9, 5, 4),
        ("raw/2024/ais-2024-01-01.csv.zst", 9, 5, 4),
    ]


def test_cleaning_preserves_columns_and_is_idempotent(spark, odd):
    inputs = Inputs(spark, odd)
    assert inputs.clean().columns == inputs.table("position_reports").columns
    assert_same_rows(clean_positions(inputs.clean()), inputs.clean())


def test_missing_numeric_column_raises(spark):
    with pytest.raises(ValueError, match="heading"):
        cast_positions(make_reports_df(spark, []).drop("heading"))


def test_deduplication_selects_min_position_with_nulls_last(spark):
    candidates = [
        {"latitude": "54.1", "longitude": "1"},
        {"sog": "-1"},
        {"sog": None},
        {"sog": "12", "cog": "360"},
    ]
    fixes_df = track_fixes(
        clean_positions(
            make_reports_df(spark, (report(FIX, **fields) for fields in candidates))
        )
    )
    assert collect_sorted(fixes_df.select(*MEASURE_COLUMNS)) == [
        (10.0, 54.0, 12.0, None, None)
    ]


def test_repairs_gps_week_rollover(spark):
    timestamps = ("2004-05-17 03:00:00", "2004-01-01 03:00:00", "2023-12-31 23:00:00")
    clean_df = clean_positions(
        make_reports_df(spark, (report(FIX, base_date_time=ts) for ts in timestamps))
    )
    assert collect_sorted(
        repair_rollovers(clean_df).select("repaired_time", "rollovers")
    ) == [(at(3 * 3600), 1)]
