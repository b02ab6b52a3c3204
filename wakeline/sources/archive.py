"""Readers for the raw archive: one CSV file per day, with a header row and usually zstd-compressed."""

import csv
import io
import logging
import math
import posixpath
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import accumulate, compress, dropwhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    pmod,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wakeline.functions.archive_names import (
    ARCHIVE_PATH_TEMPLATE,
    ARCHIVE_SUFFIX,
    DEFAULT_YEAR,
    encode_column_name,
)
from wakeline.schemas import ARCHIVE_COLUMNS, NUMERIC_COLUMNS, RAW_SCHEMA
from wakeline.sources import files
from wakeline.sources.tables import create_small_df

log = logging.getLogger(__name__)

# This much compressed CSV decompresses to roughly one default-sized Spark input partition.
COMPRESSED_BYTES_PER_TASK = 32 * 1024 * 1024

_HEADER_READERS = 16
# Spark's CSV parser requires a maxColumns limit. Rows may have this many more fields than the header.
_MAX_EXTRA_FIELDS = 20_000


class HeaderError(ValueError):
    """Raised when a CSV header is unreadable or its columns cannot be resolved by name."""


class _CsvLayout(NamedTuple):
    """Grouping key for files that can be read in a single scan."""

    header: tuple[str, ...]
    depth: int
    oversized: bool


def list_archive(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative ``file_path`` and ``size_bytes`` of every file under ``root``."""
    return create_small_df(
        spark, files.walk(spark, root), "file_path string, size_bytes bigint"
    )


def list_daily_files(spark: SparkSession, source: str) -> tuple[str, list[str]]:
    """Resolve ``source``, a file or folder, to a base folder and relative CSV paths.

    Uncompressed copies of compressed files are skipped to avoid loading a day twice. Raises
    ``FileNotFoundError`` if no files are found.
    """
    if files.is_file(spark, source):
        folder, name = posixpath.split(source)
        return folder or ".", [name]
    all_paths = (path for path, _ in files.walk(spark, source))
    visible = {
        path
        for path in all_paths
        if not any(part.startswith(("_", ".")) for part in path.split("/"))
    }
    paths = [
        p
        for p in visible
        if p.endswith(ARCHIVE_SUFFIX)
        or (p.endswith(".csv") and f"{p}.zst" not in visible)
    ]
    if not paths:
        raise FileNotFoundError(f"{source} holds no daily CSV file")
    return source, sorted(paths)


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return lowercase column names, or ``()`` for an empty file. Raises ``HeaderError`` for a bad header."""
    with files.open_file(spark, path) as stream:
        decompressed = (
            pa.CompressedInputStream(stream, "zstd")
            if path.endswith(".zst")
            else stream
        )
        lines = io.TextIOWrapper(decompressed, "utf-8-sig", "replace", newline="")
        try:
            names = tuple(
                name.strip().lower()
                for name in next(csv.reader(dropwhile(str.isspace, lines)), ())
            )
        except (OSError, csv.Error) as error:
            raise HeaderError(f"{path} cannot be read: {error}") from error
    if not names:
        log.warning("%s is empty", path)
        return ()
    if missing := [name for name in NUMERIC_COLUMNS if name not in names]:
        raise HeaderError(f"{path} has no column {', '.join(missing)}")
    if len(set(names)) < len(names):
        raise HeaderError(f"{path} names a column twice")
    return names


def find_bad_header_files(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> list[str]:
    """Return the paths under ``root`` whose header decompresses but is invalid. All header errors are logged."""

    def has_bad_header(path: str) -> bool:
        try:
            read_header(spark, f"{root}/{path}")
        except HeaderError as error:
            log.error("%s", error)
            return not isinstance(error.__cause__, OSError)
        return False

    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        return list(compress(paths, pool.map(has_bad_header, paths)))


def read_positions_csv(
    spark: SparkSession,
    root: str,
    paths: Sequence[str],
    *,
    infer: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files under ``root``, keeping all columns and adding the relative ``file_path``.

    Spark resolves CSV columns by position, so files are grouped by header, with one scan per group.
    Columns are strings unless ``infer`` enables schema inference, which costs an extra pass. Quoted fields may
    contain line breaks. If none do, disabling ``multiline`` lets Spark split uncompressed files across tasks.

    All other files are non-splittable and read by a single task. If one exceeds the per-core share of the
    total input size, its rows are repartitioned for downstream parallelism. The rest are not shuffled.
    """
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        headers = list(
            pool.map(lambda path: read_header(spark, f"{root}/{path}"), paths)
        )
        sizes = list(pool.map(lambda path: files.size(spark, f"{root}/{path}"), paths))
    size_threshold = max(
        COMPRESSED_BYTES_PER_TASK, sum(sizes) / spark.sparkContext.defaultParallelism
    )
    groups = defaultdict(list)
    for path, header, size in zip(paths, headers, sizes, strict=True):
        if header:
            oversized = (multiline or path.endswith(".zst")) and size > size_threshold
            groups[_CsvLayout(header, path.count("/") + 1, oversized)].append(
                files.FileEntry(path, size)
            )

    def read_group(layout: _CsvLayout) -> DataFrame:
        schema = (
            None
            if infer
            else StructType(
                [
                    StructField(encode_column_name(name), StringType())
                    for name in layout.header
                ]
            )
        )
        reader = spark.read.options(
            header=True, escape='"', inferSchema=infer, multiLine=multiline
        )
        reader = reader.option("maxColumns", len(layout.header) + _MAX_EXTRA_FIELDS)
        df = reader.csv(
            [files.literal(f"{root}/{entry.file_path}") for entry in groups[layout]],
            schema,
        )
        missing_cols = {
            name: lit(None).cast("string")
            for name in ARCHIVE_COLUMNS
            if name not in layout.header
        }
        df = df.withColumns(
            {**missing_cols, "file_path": _relative_path(layout.depth)}
        ).drop("")
        return _repartition_by_file(df, groups[layout]) if layout.oversized else df

    if not groups:
        return create_small_df(spark, [], RAW_SCHEMA)
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), map(read_group, groups)
    )


def read_archive(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Read raw rows for ``dates``, each from its own year's folder. Defaults to 1 January of ``year``."""
    days = [f"{year}-01-01"] if dates is None else sorted(set(dates))
    return read_positions_csv(
        spark,
        root,
        [ARCHIVE_PATH_TEMPLATE % (day.partition("-")[0], day) for day in days],
    )


def _relative_path(depth: int) -> Column:
    """Return the last ``depth`` segments of the source file path, decoded from Spark's percent-encoded URI."""
    encoded = substring_index("_metadata.file_path", "/", -depth)
    return when(
        encoded.contains("%"), url_decode(replace(encoded, lit("+"), lit("%2B")))
    ).otherwise(encoded)


def _repartition_by_file(
    rows: DataFrame, entries: Sequence[files.FileEntry]
) -> DataFrame:
    """Hash-partition each file's rows across a dedicated range of partitions, proportional to its size."""

    def lookup_by_file(values: Iterable[int]) -> Column:
        paths = lit([entry.file_path for entry in entries])
        return map_from_arrays(paths, lit(list(values)))[col("file_path")]

    counts = [
        math.ceil(entry.size_bytes / COMPRESSED_BYTES_PER_TASK) for entry in entries
    ]
    partition_id = lookup_by_file(accumulate(counts[:-1], initial=0)) + pmod(
        F.hash(*ARCHIVE_COLUMNS), lookup_by_file(counts)
    )
    return rows.repartitionById(sum(counts), partition_id)
