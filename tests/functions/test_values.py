"""Tests for parsing numbers, timestamps, names and codes from strings."""

import datetime
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, struct

from tests.support.rows import evaluate
from wakeline.functions.ais import imo_status, known_number, known_text, vessel_class
from wakeline.functions.archive_names import archive_partition_columns, archive_path
from wakeline.functions.numbers import parse_double, parse_id
from wakeline.functions.times import HOUR, floor_time, format_time, parse_time, utc_day

few_examples = settings(max_examples=10, deadline=None, database=None)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper that checks a column function against ``{input: expected}`` cases, with ANSI mode on and off."""

    def assert_cases(column_fn, cases, data_type="string"):
        actual = evaluate(
            spark, column_fn(col("value")), f"value {data_type}", zip(cases)
        )
        assert dict(zip(cases, map(repr, actual), strict=True)) == {
            key: repr(value) for key, value in cases.items()
        }

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_cases
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_id_truncates_fractions_and_preserves_64_bit_precision(check):
    valid = {
        "12": 12,
        " 12 ": 12,
        "+007": 7,
        "12.7": 12,
        "-12.7": -12,
        ".5": 0,
        "5.": 5,
        "1e3": 1000,
        "1e-400": 0,
    }
    large = {
        "3.66999999E8": 366999999,
        str(2**63 - 1): 2**63 - 1,
        f"{2**63 - 1}.9": 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = (
        None,
        "",
        ".",
        "abc",
        "1 2",
        "1,5",
        "12f",
        "0x10",
        "NaN",
        "Infinity",
        "1e19",
        "1e999",
        str(2**63),
        "١٢",
    )
    check(parse_id, valid | large | dict.fromkeys(invalid))


def test_parse_double_accepts_only_decimals_nan_and_infinity(check):
    valid = {
        " 1.5 ": 1.5,
        "+.5": 0.5,
        "007": 7.0,
        "-1E2": -100.0,
        "NaN": math.nan,
        "-Infinity": -math.inf,
    }
    check(
        parse_double,
        valid
        | dict.fromkeys(
            (None, "", " ", "4,5", "7 kn", "12f", "3D", "0x1p3", "1e", "1_0")
        ),
    )


def test_parse_time_requires_valid_timestamp_in_exact_format(check):
    # The second timestamp falls in a daylight saving gap in the session time zone.
    valid = (
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
        "1582-10-10 00:00:00",
    )
    out_of_range = (
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
    )
    malformed = (
        "2024-01-01T00:00:00",
        "2024-1-1 0:00:00",
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00:00\n",
        None,
    )
    cases = {text: datetime.datetime.fromisoformat(text) for text in valid}
    check(parse_time, cases | dict.fromkeys((*out_of_range, *malformed)))


@few_examples
@given(st.lists(st.datetimes(), min_size=20))
def test_time_functions_use_utc(spark, times):
    parts = struct(
        format_time("time"), utc_day("time"), format_time(floor_time("time", HOUR))
    )
    actual = [
        tuple(row.values())
        for row in evaluate(spark, parts, "time timestamp", zip(times))
    ]
    assert actual == [
        (t.isoformat(" ", "seconds"), t.date(), f"{t.isoformat(' ', 'hours')}:00:00")
        for t in times
    ]


def test_maps_dates_to_archive_paths_and_paths_to_partitions(check):
    check(
        archive_path,
        {datetime.date(2023, 12, 31): "raw/2023/ais-2023-12-31.csv.zst"},
        "date",
    )
    partitions_by_path = {
        "raw/2024/ais-2024-01-02.csv.zst": "2024 2024-01-02",
        "raw/2024/ais-2024-01-02.csv": "2024 2024-01-02~raw%2F2024%2Fais-2024-01-02.csv",
        "ais-2024-01-02.csv": "0 2024-01-02~ais-2024-01-02.csv",
        "raw/2023/ais-2024-01-02.csv.zst": "2023 2024-01-02",
        "extra/x.csv": "0 ~extra%2Fx.csv",
    }
    check(
        lambda path: concat_ws(" ", *archive_partition_columns(path).values()),
        partitions_by_path,
    )


def test_identity_fields_are_normalized_or_null_when_unknown(check):
    check(known_text, {" Åsa ii ": "ÅSA II", "  ": None, None: None})
    check(
        known_number,
        {
            " 70 ": 70,
            "0070": 70,
            **dict.fromkeys(("0", "70.0", "-1", "12345", "", None)),
        },
    )


def test_imo_status_validates_format_and_check_digit(check):
    absent = ("", "IMO0000000")
    malformed = ("9074729", "IMO907472", "IMO90747299")
    cases = dict.fromkeys(absent, "absent") | dict.fromkeys(malformed, "bad_format")
    check(imo_status, cases | {"IMO9074729": "valid", "IMO9074728": "bad_check"})


def test_maps_type_codes_to_vessel_classes(check):
    classes = {
        30: "fishing",
        52: "tug",
        37: "pleasure",
        69: "passenger",
        70: "cargo",
        89: "tanker",
        90: "other",
    }
    check(vessel_class, classes | {None: "unknown"}, "int")
