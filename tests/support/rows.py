"""Helpers for building small test inputs and collecting results. Timestamps are naive datetimes in UTC."""

import datetime
import json
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession

from tests.support.compare import run_sql, to_arrow
from wakeline.plans.definitions import build_definition_sql
from wakeline.schemas import ARCHIVE_COLUMNS, MOTION_SCHEMA, ORIGIN_SCHEMA, RAW_SCHEMA
from wakeline.sources.tables import create_small_df

BASE_TIME = datetime.datetime(2024, 1, 1)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
LOG_ARROW_SCHEMA = pa.schema(
    {
        "offset_no": "int64",
        "partition_no": "int32",
        "topic": "string",
        "logged_at": TIMESTAMP_TYPE,
        "payload": "binary",
    }
)
FEED_ARROW_SCHEMA = pa.schema({"received_at": TIMESTAMP_TYPE, "message": "string"})


class Fix(NamedTuple):
    """A position fix, with its time given in seconds since ``BASE_TIME``."""

    mmsi: int
    second: int
    longitude: float
    latitude: float
    sog: float | None = 10.0
    cog: float | None = 90.0
    heading: float | None = None


def at(seconds: float) -> datetime.datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + datetime.timedelta(seconds=seconds)


def as_fix(row: Row) -> Fix:
    """Convert a fix table row to a ``Fix``."""
    mmsi, fix_time, *measurements = row
    return Fix(mmsi, int((fix_time - BASE_TIME).total_seconds()), *measurements)


def collect_sorted(result: DataFrame | pa.Table) -> list[Row]:
    """Collect all rows and sort them, nulls first."""
    rows = [Row(**values) for values in to_arrow(result).to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_rows(folder: str, name: str, where: str = "true") -> list[Row]:
    """Run one of the library's SQL definitions in DuckDB and return the sorted rows."""
    return collect_sorted(
        run_sql(folder, f"SELECT * FROM ({build_definition_sql(name)}) WHERE {where}")
    )


def evaluate(
    spark: SparkSession, expression: Column, schema: str, rows: Iterable[Sequence]
) -> list:
    """Evaluate the expression on each row and return the values in input order."""
    return to_arrow(create_small_df(spark, rows, schema).select(expression))[
        0
    ].to_pylist()


def make_fixes_df(spark: SparkSession, fixes: Iterable[Fix]) -> DataFrame:
    """Build a DataFrame of fixes with the schema the operators expect."""
    schema = f"mmsi bigint, fix_time timestamp, {MOTION_SCHEMA}, heading double, fix_day date"
    return create_small_df(
        spark,
        ((mmsi, at(second), *rest, at(second).date()) for mmsi, second, *rest in fixes),
        schema,
    )


def daily_file_path(day: object) -> str:
    """Return the archive file path for a date."""
    return f"raw/{str(day)[:4]}/ais-{day}.csv.zst"


def report(fix: Fix, **texts: str | None) -> dict[str, str | None]:
    """Build the raw archive row for a fix, with optional field overrides."""
    fix_values = (fix.mmsi, at(fix.second), *fix[2:])
    fields = {
        name: str(value)
        for name, value in zip(ARCHIVE_COLUMNS, fix_values, strict=False)
        if value is not None
    }
    return (
        dict.fromkeys(ARCHIVE_COLUMNS)
        | fields
        | {"file_path": daily_file_path(at(fix.second).date())}
        | texts
    )


def make_reports_df(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of ``report`` rows with the schema the operators expect."""
    return create_small_df(spark, (row.values() for row in reports), RAW_SCHEMA)


def payload(fix: Fix, **fields: object) -> bytes:
    """Build the JSON event payload for a fix, with optional field overrides."""
    motion = dict(zip(Fix._fields[2:6], fix[2:6], strict=True))
    return json.dumps(
        {"mmsi": fix.mmsi, "base_date_time": str(at(fix.second)), **motion, **fields}
    ).encode()


def message(fix: Fix, **fields: object) -> str:
    """Build the feed's position report message for a fix, with optional top-level field overrides."""
    body = dict(
        zip(
            ("UserID", "Longitude", "Latitude", "Sog", "Cog"),
            (fix.mmsi, *fix[2:6]),
            strict=True,
        )
    )
    return json.dumps(
        {"MessageType": "PositionReport", "Message": {"PositionReport": body}, **fields}
    )


def make_records_df(spark: SparkSession, payloads: Iterable[bytes | None]) -> DataFrame:
    """Build a DataFrame with one record per payload, at consecutive offsets in a single topic partition."""
    records = (
        (value, "ais-events", 0, offset, at(offset))
        for offset, value in enumerate(payloads)
    )
    return create_small_df(
        spark, records, f"value binary, {ORIGIN_SCHEMA}, logged_at timestamp"
    )


def make_log_table(payloads: Iterable[bytes | None], first_offset: int = 0) -> pa.Table:
    """Build an Arrow table for a log folder, with one row per payload, logged one second apart."""
    return make_arrow_table(
        LOG_ARROW_SCHEMA,
        (
            (n, 0, "ais-events", at(n), value)
            for n, value in enumerate(payloads, first_offset)
        ),
    )


def make_arrow_table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_parquet_file(folder: Path, table: pa.Table) -> None:
    """Add a Parquet file to a folder atomically, since a stream may be reading from it."""
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(table, folder / f".{name}")
    (folder / f".{name}").rename(folder / name)


def write_lines(path: Path, *lines: str) -> None:
    """Write lines of text, compressed with zstd if the path ends in ``.zst``."""
    data = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        pa.compress(data, "zstd", asbytes=True)
        if data and path.suffix == ".zst"
        else data
    )


def data_files(table: Path) -> dict[Path, int]:
    """Map a table's Parquet files to their modification times, so tests can check they were not rewritten."""
    return {path: path.stat().st_mtime_ns for path in table.rglob("*.parquet")}
