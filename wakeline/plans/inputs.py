"""Readers for a folder of input tables, each a Parquet file or directory named ``<table>.parquet``."""

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.jobs.fix_tables import fix_table
from wakeline.operators.cleaning import clean_positions
from wakeline.operators.events import valid_events
from wakeline.operators.fixes import track_fixes
from wakeline.schemas import FEED_SCHEMA, RAW_SCHEMA, REQUEST_SCHEMA
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import read_table
from wakeline.sources.topics import FolderTopic, read_feed_stream

SCHEMAS = {
    "position_reports": RAW_SCHEMA,
    "delivery_lines": "delivery_id bigint, line_no bigint, file_path string, line_text string",
    "feed_messages": FEED_SCHEMA,
    "archive_files": "file_path string, size_bytes bigint",
    "load_requests": REQUEST_SCHEMA,
    "subscription_boxes": (
        "subscriber string, min_latitude double, max_latitude double, min_longitude double, max_longitude double"
    ),
    "ports": "port_id bigint, longitude double, latitude double, radius_km double",
    "sea_zones": (
        "zone_id bigint, zone_kind string, speed_limit double, ring array<struct<longitude: double, latitude: double>>"
    ),
    "passage_lines": "line_id bigint, longitude_a double, latitude_a double, longitude_b double, latitude_b double",
    "hull_engines": "entry_id bigint, imo string, main_kw double, design_speed double",
    "emission_factors": (
        "vessel_class string, usual_length double, power_factor double, design_speed double, still_load double, "
        "base_load double, fuel_rate double, co2_rate double, nox_rate double, sox_rate double"
    ),
}


class WithFixTable(NamedTuple):
    """An input folder paired with a precomputed fix table from ``build_fix_table``.

    Reading from this table avoids parsing the archive and saves one shuffle. The caller must keep it up to date.
    """

    folder: str
    fixes: str


Folder = str | WithFixTable


class Inputs:
    """Reader for the tables in ``folder``, with preprocessing steps shared by many queries."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self.spark = spark
        self.folder, self._fix_table = (
            folder if isinstance(folder, WithFixTable) else (folder, None)
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table, selecting only the columns that the queries use."""
        return read_table(self.spark, self._path(name), SCHEMAS[name])

    def event_log(self) -> FolderTopic:
        """Return the dump of broker records as a topic."""
        return FolderTopic(self._path("event_log"))

    def log_stream(self, root: str) -> DataFrame:
        """Stream the event log from the earliest offset, for a job with checkpoints under ``root``."""
        return self.event_log().read_stream(
            self.spark, "earliest", f"{root}/checkpoints"
        )

    def feed_stream(self) -> DataFrame:
        """Read the captured feed messages as a stream."""
        return read_feed_stream(self.spark, self._path("feed_messages"))

    def valid_events(self) -> DataFrame:
        """Return the well-formed, complete events in the log."""
        return valid_events(self.event_log().read(self.spark))

    def clean(self) -> DataFrame:
        """Return the archive rows that have an MMSI and a position."""
        return clean_positions(self.table("position_reports"))

    def fixes(self) -> DataFrame:
        """Return the archive's fixes, for plans that read them once."""
        if self._fix_table:
            return read_table(
                self.spark,
                self._fix_table,
                fix_table(self.spark, self._fix_table).schema,
            )
        return track_fixes(self.clean())

    def fixes_between(
        self, first_day: datetime.date, last_day: datetime.date
    ) -> DataFrame:
        """Return fixes in an inclusive date range. Valid raw timestamps sort as text, allowing predicate pushdown."""
        if self._fix_table:
            return self.fixes().filter(col("fix_day").between(first_day, last_day))
        in_date_range = col("base_date_time").between(
            f"{first_day} 00:00:00", f"{last_day} 23:59:59"
        )
        return track_fixes(
            clean_positions(self.table("position_reports").filter(in_date_range))
        )

    def stored_fixes(self) -> DataFrame:
        """Return the archive's fixes as a materialized table, for plans that read them multiple times."""
        return self.fixes() if self._fix_table else materialize(self.fixes())

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
