"""Tests for full rebuilds and incremental daily loads of the history table from CSV files."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.support.rows import data_files, daily_file_path, collect_sorted, write_lines
from wakeline.jobs.history import (
    history_table,
    load_days,
    process_history,
    read_history,
)
from wakeline.sources.archive import HeaderError

HEADER = "mmsi,longitude,latitude,sog,cog,heading,vessel_name"
EVE, NEW_YEAR = "2023-12-31", "2024-01-01"


class HistoryFixture:
    """Test environment with a source directory of two daily files, an archive and a history table."""

    def __init__(self, spark, root):
        self.spark = spark
        self.source = root / "source"
        self.archive = root / "archive"
        self.table = history_table(spark, f"{root}/history")
        self.offer(EVE, "1,2,3,4,5,6,a")
        self.offer(NEW_YEAR, '2,2,3,,,," b, ""c"" \\"', "x,2,3,4,5,6,d", "3,,3,4,5,6,e")

    def offer(self, day, *lines, header=HEADER):
        write_lines(self.source / daily_file_path(day), header, *lines)

    def offer_damaged(self, day, damage):
        """Write a source file that is truncated or corrupted well past its header."""
        self.offer(
            day,
            *(f"{n},{n * 7919 % 10_007},3,4,5,6,name {n**3}" for n in range(40_000)),
        )
        original = (self.source / daily_file_path(day)).read_bytes()
        truncated = original[: len(original) * 3 // 4]
        (self.source / daily_file_path(day)).write_bytes(
            truncated if damage == "cut" else truncated.ljust(len(original), b"\xff")
        )

    def process(self, subpath="", **choices):
        return collect_sorted(
            process_history(
                self.spark, str(self.source / subpath), self.table.path, **choices
            )
        )

    def load(self, *days, **choices):
        report_df = load_days(
            self.spark,
            str(self.source),
            str(self.archive),
            self.table.path,
            days,
            **choices,
        )
        return [(row.action, row.stored_records) for row in collect_sorted(report_df)]

    def stored(self):
        return collect_sorted(self.table.read().select("mmsi", "year", "date"))


@pytest.fixture
def site(spark, tmp_path):
    return HistoryFixture(spark, tmp_path)


def test_process_reports_row_counts_and_is_idempotent(site):
    assert site.process() == site.process() == [(4, 2, 2)]
    assert site.stored() == [(1, 2023, EVE), (2, 2024, NEW_YEAR)]
    assert collect_sorted(site.table.read().select("vessel_name")) == [
        (' b, "c" \\',),
        ("a",),
    ]


def test_process_single_file_overwrites_entire_table(site):
    site.process()
    assert site.process(daily_file_path(EVE)) == [(1, 1, 0)]
    assert site.stored() == [(1, 2023, EVE)]


def test_process_can_infer_types_of_extra_columns(spark, site):
    site.offer(EVE, "1,2,3,4,5,6,7.5", header=HEADER.replace("vessel_name", "draft"))
    process_history(
        spark, str(site.source / daily_file_path(EVE)), site.table.path, infer=True
    )
    assert collect_sorted(
        spark.read.parquet(site.table.path).select("mmsi", "longitude", "draft")
    ) == [(1, 2.0, 7.5)]


@pytest.mark.parametrize("lines", [(), (HEADER,)], ids=["no bytes", "just a header"])
def test_empty_file_reports_zero_counts(site, lines):
    write_lines(site.source / daily_file_path(EVE), *lines)
    assert site.process(daily_file_path(EVE)) == [(0, 0, 0)]


def test_invalid_input_fails_before_modifying_table(site):
    site.process()
    site.offer("2024-01-02", "4,2,3,4,5", header="mmsi,longitude,latitude,sog,cog")
    with pytest.raises(HeaderError, match="heading"):
        site.process()
    (site.source / "nothing").mkdir()
    with pytest.raises(FileNotFoundError):
        site.process("nothing")
    assert len(site.stored()) == 2


def test_load_without_dates_archives_and_stores_only_default_day(site):
    assert site.load() == [("loaded", 1)]
    assert site.stored() == [(2, 2024, NEW_YEAR)]
    assert list(site.archive.rglob("*.zst")) == [
        site.archive / daily_file_path(NEW_YEAR)
    ]
    assert (site.archive / daily_file_path(NEW_YEAR)).read_bytes() == (
        site.source / daily_file_path(NEW_YEAR)
    ).read_bytes()


def test_load_applies_if_exists_policy_to_existing_partition(site):
    site.load(EVE, NEW_YEAR)
    other_year_files = data_files(Path(site.table.path) / "year=2023")
    site.offer(NEW_YEAR, "7,2,3,4,5,6,f", "8,2,3,4,5,6,g")
    assert site.load(NEW_YEAR, if_exists="skip") == [("skipped", 1)]
    assert site.load(NEW_YEAR, if_exists="refuse") == [("refused", 1)]
    assert site.load(NEW_YEAR, NEW_YEAR, if_exists="replace") == [("replaced", 2)] * 2
    assert [row.mmsi for row in site.stored()] == [1, 7, 8]
    assert data_files(Path(site.table.path) / "year=2023") == other_year_files
    with pytest.raises(ValueError, match="if_exists"):
        site.load(NEW_YEAR, if_exists="append")


def test_missing_and_empty_files_do_not_block_other_days(site):
    write_lines(site.source / daily_file_path("2024-01-02"))
    site.offer("2024-01-03")
    days = ("2024-01-02", "2024-01-03", "2024-01-04", "junk", EVE)
    assert site.load(*days) == [
        ("empty", 0),
        ("loaded", 0),
        ("missing", 0),
        ("missing", 0),
        ("loaded", 1),
    ]
    assert site.load("2024-01-03") == [("skipped", 0)]


def test_bad_header_does_not_block_other_days_or_overwrite_data(site):
    site.load(NEW_YEAR)
    site.offer(NEW_YEAR, "4,2", header="mmsi,longitude")
    assert site.load(NEW_YEAR, EVE, if_exists="replace") == [
        ("bad_header", 0),
        ("loaded", 1),
    ]
    assert site.stored() == [(1, 2023, EVE), (2, 2024, NEW_YEAR)]
    assert (site.archive / daily_file_path(NEW_YEAR)).read_bytes() != (
        site.source / daily_file_path(NEW_YEAR)
    ).read_bytes()


@pytest.mark.parametrize("damage", ["cut", "corrupt"])
def test_corrupt_download_does_not_overwrite_archive_or_table(site, damage):
    site.load(NEW_YEAR)
    archived_bytes = (site.archive / daily_file_path(NEW_YEAR)).read_bytes()
    site.offer_damaged(NEW_YEAR, damage)
    assert site.load(NEW_YEAR, EVE, if_exists="replace") == [
        ("damaged", 0),
        ("loaded", 1),
    ]
    assert [path.read_bytes() for path in (site.archive / "raw/2024").iterdir()] == [
        archived_bytes
    ]
    table_files = data_files(Path(site.table.path))
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        site.process()
    assert data_files(Path(site.table.path)) == table_files and site.stored() == [
        (1, 2023, EVE),
        (2, 2024, NEW_YEAR),
    ]


def test_year_rebuild_drops_stale_partitions_and_preserves_other_years(site):
    site.process()
    other_year_files = data_files(Path(site.table.path) / "year=2023")
    site.offer("2024-01-02", "5,2,3,4,5,6,h", "x,2,3,4,5,6,i")
    assert site.process(daily_file_path("2024-01-02"), year=2024) == [(2, 1, 1)]
    assert site.table.partitions() == [("2023", EVE), ("2024", "2024-01-02")]
    assert site.process(year=2024) == [(5, 2, 3)]
    assert data_files(Path(site.table.path) / "year=2023") == other_year_files
    with pytest.raises(FileNotFoundError, match="2022"):
        site.process(year=2022)


def test_load_preserves_quoted_newlines_and_unknown_columns(spark, site):
    site.offer(
        NEW_YEAR,
        '2,2,3,,,,"A\nB",IMO1,1999,fine',
        header=f"{HEADER},imo,year,sea state",
    )
    site.load(EVE, NEW_YEAR)
    history_df = read_history(spark, site.table.path)
    assert history_df.columns[-2:] == ["sea state", "year"]
    actual = sorted(
        (row.vessel_name, row.imo, *row[-4:]) for row in history_df.collect()
    )
    assert actual == [
        ("A\nB", "IMO1", 2024, NEW_YEAR, "fine", "1999"),
        ("a", None, 2023, EVE, None, None),
    ]
