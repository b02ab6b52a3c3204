"""Tests for reading and listing the raw archive."""

import datetime

import pytest

from tests.support.rows import daily_file_path, collect_sorted, write_lines
from wakeline.operators.archive import audit_archive
from wakeline.sources import archive

HEADER = "mmsi,longitude,latitude,sog,cog,heading"


def test_columns_are_resolved_by_name_in_each_file(spark, tmp_path):
    write_lines(tmp_path / "a.csv.zst", f"\ufeff{HEADER},note", "1,2,3,4,5,6,extra")
    write_lines(
        tmp_path / "odd [1]+/b%.csv",
        "Heading,COG,SOG,latitude,longitude,MMSI",
        "6,5,4,3,2,7",
    )
    df = archive.read_positions_csv(
        spark, str(tmp_path), ["a.csv.zst", "odd [1]+/b%.csv"]
    )
    assert collect_sorted(
        df.select("mmsi", "longitude", "heading", "note", "draft", "file_path")
    ) == [
        ("1", "2", "6", "extra", None, "a.csv.zst"),
        ("7", "2", "6", None, None, "odd [1]+/b%.csv"),
    ]


@pytest.mark.parametrize("name", ["a.csv", "a.csv.zst"])
def test_very_long_header_is_parsed(spark, tmp_path, name):
    padding = [letter * 9_000 for letter in "abcdefghijklmnopqrstuvwxyz"]
    write_lines(
        tmp_path / name,
        ",".join([HEADER, *padding, "vessel_name"]),
        "1,2,3,4,5,6" + "," * 27 + "Gull",
    )
    assert collect_sorted(
        archive.read_positions_csv(spark, str(tmp_path), [name]).select("vessel_name")
    ) == [("Gull",)]


def test_types_are_inferred_on_request(spark, tmp_path):
    write_lines(tmp_path / "a.csv", f"{HEADER},draft", "1,2.5,3,4,5,6,7.5")
    types = dict(
        archive.read_positions_csv(spark, str(tmp_path), ["a.csv"], infer=True).dtypes
    )
    assert (types["mmsi"], types["draft"]) == ("int", "double")


@pytest.mark.parametrize(
    ("header", "fault"),
    [("mmsi,longitude,latitude,sog", "cog"), (f"{HEADER},sog", "twice")],
)
def test_invalid_header_raises(spark, tmp_path, header, fault):
    write_lines(tmp_path / "a.csv.zst", header)
    with pytest.raises(archive.HeaderError, match=fault):
        archive.read_positions_csv(spark, str(tmp_path), ["a.csv.zst"])


def test_uncompressed_file_with_zst_extension_raises(spark, tmp_path):
    (tmp_path / "a.csv.zst").write_text(HEADER)
    with pytest.raises(archive.HeaderError, match="a.csv.zst"):
        archive.read_positions_csv(spark, str(tmp_path), ["a.csv.zst"])


def test_large_compressed_file_is_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "COMPRESSED_BYTES_PER_TASK", 1000)
    write_lines(
        tmp_path / "a.csv.zst", HEADER, *(f"{n},{n * n},3,4,5,6" for n in range(2000))
    )
    df = archive.read_positions_csv(spark, str(tmp_path), ["a.csv.zst"])
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 2000 and len(sizes) == df.rdd.getNumPartitions() > 1


def test_daily_files_are_selected_by_year_and_date(spark, tmp_path):
    for mmsi, day in enumerate(("2023-01-01", "2023-12-31", "2024-01-01")):
        write_lines(tmp_path / daily_file_path(day), HEADER, f"{mmsi},2,3,4,5,6")

    def read_ids(**filters):
        return [
            row.mmsi
            for row in collect_sorted(
                archive.read_archive(spark, str(tmp_path), **filters)
            )
        ]

    assert (
        read_ids(),
        read_ids(year=2023),
        read_ids(dates=["2023-12-31", "2024-01-01", "2024-01-01"]),
    ) == (["2"], ["0"], ["1", "2"])


def test_listing_skips_duplicate_temporary_and_hidden_files(spark, tmp_path):
    for name in (
        "a.csv",
        "a.csv.zst",
        "b.csv",
        "c.csv.zst.tmp",
        ".d.csv",
        "_work/e.csv",
    ):
        write_lines(tmp_path / name, HEADER)
    assert archive.list_daily_files(spark, str(tmp_path)) == (
        str(tmp_path),
        ["a.csv.zst", "b.csv"],
    )
    assert archive.list_daily_files(spark, f"{tmp_path}/a.csv") == (
        str(tmp_path),
        ["a.csv"],
    )


def test_audit_distinguishes_empty_from_missing_files(spark, tmp_path):
    write_lines(tmp_path / daily_file_path("2024-01-01"), HEADER)
    write_lines(tmp_path / daily_file_path("2024-01-02"))
    write_lines(tmp_path / "raw/2024/ais-2024-01-03.csv", HEADER)
    listing = archive.list_archive(spark, str(tmp_path))
    audit = collect_sorted(
        audit_archive(listing, datetime.date(2024, 1, 1), datetime.date(2024, 1, 3))
    )
    assert [row[1:3] for row in audit] == [
        (True, "ok"),
        (True, "empty"),
        (False, "bad_format"),
        (True, "missing"),
    ]
