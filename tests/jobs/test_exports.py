"""Tests for data lake exports, reading the output files without Spark."""

import csv
import datetime
import itertools
import json

import pytest

from tests.support.rows import Fix, reference_rows, make_fixes_df, collect_sorted
from wakeline.jobs.exports import export_extracts, export_track_lines
from wakeline.plans.inputs import SCHEMAS
from wakeline.sources.tables import create_small_df


def test_exports_one_csv_directory_per_subscriber(spark, tmp_path):
    fixes_df = make_fixes_df(
        spark,
        [
            Fix(1, -1, 2, 3),
            Fix(1, 86_399, 2, 3),
            Fix(1, 86_400, 2, 3),
            Fix(2, 0, 50, 3),
        ],
    )
    boxes_df = create_small_df(
        spark, [("a/b", 0, 5, 0, 5), ("a/b", 3, 3, 2, 2)], SCHEMAS["subscription_boxes"]
    )
    export_extracts(
        fixes_df,
        boxes_df,
        datetime.date(2024, 1, 1),
        datetime.date(2024, 1, 1),
        str(tmp_path),
    )
    [path] = tmp_path.glob("subscriber=*/*.csv")
    assert list(csv.reader(path.read_text().splitlines())) == [
        ["mmsi", "fix_time", "longitude", "latitude", "sog", "cog", "heading"],
        ["1", "2024-01-01 23:59:59", "2.0", "3.0", "10.0", "90.0", ""],
    ]


def test_geojson_track_splits_at_antimeridian_but_not_at_midnight(spark, tmp_path):
    fixes = [
        Fix(1, -600, 179.99, 1e-7),
        Fix(1, -1, -179.99, 0),
        Fix(1, 600, -179.98, 0),
        Fix(2, 0, 0, 0),
    ]
    export_track_lines(make_fixes_df(spark, fixes), str(tmp_path))
    [path] = tmp_path.glob("start_day=2023-12-31/*.txt")
    feature = json.loads(path.read_text())
    assert feature["type"] == "Feature" and feature["properties"]["fixes"] == 3
    assert feature["geometry"]["coordinates"] == [
        [[179.99, 1e-7], [179.99, 1e-7]],
        [[-179.99, 0], [-179.98, 0]],
    ]


@pytest.mark.parametrize("query", ["track_line_export"])
def test_track_lines_match_segment_fixes(result, folder):
    expected = []
    for key, group in itertools.groupby(
        reference_rows(folder, "segment_fixes"), lambda fix: (fix.mmsi, fix.segment_no)
    ):
        segment, lines = list(group), []
        for fix in segment:
            if not lines or abs(fix.longitude - lines[-1][-1][0]) > 180:
                lines.append([])
            lines[-1].append([fix.longitude, fix.latitude])
        geometry = {
            "type": "MultiLineString",
            "coordinates": [line * 2 if len(line) == 1 else line for line in lines],
        }
        if len(segment) > 1:
            expected.append(
                (
                    *key,
                    segment[0].fix_time,
                    segment[-1].fix_time,
                    len(segment),
                    len(lines),
                    geometry,
                )
            )
    assert [
        (*row[:-1], json.loads(row.geometry)) for row in collect_sorted(result)
    ] == expected
