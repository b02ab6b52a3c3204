"""Naming conventions for raw archive files (``raw/<year>/ais-<date>.csv.zst``) and their partitions and columns."""

import re
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_extract,
    url_encode,
    when,
)

ARCHIVE_PATH_TEMPLATE = "raw/%s/ais-%s.csv.zst"
ARCHIVE_SUFFIX = ".csv.zst"
DEFAULT_YEAR = 2024
UNKNOWN_YEAR = 0

# Columns that the history table adds to the source CSV columns.
_ADDED_COLUMNS = ("file_path", "delivery_id", "line_no", "year", "date")


def archive_path(date: Column, year: Column | None = None) -> Column:
    """Build the path of a daily file in the ``year`` directory, which defaults to the year of ``date``."""
    return format_string(
        ARCHIVE_PATH_TEMPLATE,
        F.year(date) if year is None else year,
        date.cast("string"),
    )


def to_archive_path(relative_path: str) -> str:
    """Normalize a daily file name, with or without a year directory, to its archive path. Other paths are unchanged."""
    match = re.fullmatch(r"(?:(\d{4})/)?(ais-(\d{4})-[^/]*)", relative_path)
    return f"raw/{match[1] or match[3]}/{match[2]}" if match else relative_path


def archive_partition_columns(file_path: Column) -> dict[str, Column]:
    """Derive the ``year`` and ``date`` partition columns from a file path. Each path gets a distinct partition.

    The year comes from the directory under ``raw``, so a file misplaced in another year never overwrites the
    correct one. A file with a nonstandard path, such as a decompressed copy, has that path appended to its ``date``.
    """
    year = regexp_extract(file_path, r"\Araw/([1-9]\d{0,8})/", 1).try_cast("int")
    date = regexp_extract(file_path, r"(?:\A|/)ais-([\d-]+)\.csv(?:\.zst)?\z", 1)
    is_canonical = (
        (date != "") & year.isNotNull() & (file_path == archive_path(date, year))
    )
    return {
        "year": coalesce(year, lit(UNKNOWN_YEAR)),
        "date": when(is_canonical, date).otherwise(
            concat(date, lit("~"), url_encode(file_path))
        ),
    }


def encode_column_name(csv_name: str) -> str:
    """Encode a CSV column name for storage in the history table.

    Spark is case-insensitive and treats dots as field access, so characters outside ``[a-z0-9_]`` are
    percent-encoded. So is the first letter of a name that collides with a column the table adds.
    """
    escape_pattern = r"\A." if csv_name in _ADDED_COLUMNS else "[^a-z0-9_]"
    return re.sub(
        escape_pattern,
        lambda match: "".join(f"%{byte:02x}" for byte in match[0].encode()),
        csv_name,
    )


def decode_column_name(encoded_name: str) -> str:
    """Restore the original CSV column name. This is the inverse of ``encode_column_name``."""
    return unquote(encoded_name)
