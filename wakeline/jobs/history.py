"""Full rebuilds and incremental daily loads of the processed history table from the raw archive."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, substring, when
from pyspark.sql.types import StructType

from wakeline.functions.archive_names import (
    archive_partition_columns,
    decode_column_name,
    to_archive_path,
)
from wakeline.operators.archive import (
    POLICY_ACTIONS,
    assign_load_actions,
    resolve_requests,
)
from wakeline.operators.cleaning import clean_positions
from wakeline.operators.core.joins import lookup_join
from wakeline.schemas import ARCHIVE_COLUMNS, MEASURE_COLUMNS, REQUEST_SCHEMA
from wakeline.sources import files
from wakeline.sources.archive import (
    list_daily_files,
    list_archive,
    read_positions_csv,
    find_bad_header_files,
)
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import (
    Partition,
    PartitionedTable,
    read_table,
    create_small_df,
)
from wakeline.sources.transfer import copy_files

log = logging.getLogger(__name__)

DAY_PARTITION_COLUMNS = ("year", "date")
# delivery_id and line_no are only populated for rows loaded from a delivery.
KNOWN_COLUMNS = (
    *ARCHIVE_COLUMNS,
    "file_path",
    "delivery_id",
    "line_no",
    *DAY_PARTITION_COLUMNS,
)

_COLUMN_TYPES = {
    "mmsi": "bigint",
    "delivery_id": "bigint",
    "line_no": "bigint",
    "year": "int",
}
_COLUMN_TYPES |= dict.fromkeys(MEASURE_COLUMNS, "double")
_SCHEMA = ", ".join(
    f"{name} {_COLUMN_TYPES.get(name, 'string')}" for name in KNOWN_COLUMNS
)


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of cleaned positions, partitioned by archive year and date (one partition per daily file)."""
    return PartitionedTable(spark, path, _SCHEMA, DAY_PARTITION_COLUMNS)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history table with a merged schema: ``KNOWN_COLUMNS`` first, then extra columns sorted by name.

    Extra columns keep their original names, even if ambiguous to Spark, and are null for files that lack them.
    """
    table = history_table(spark, path)
    if not table.partitions():
        return table.read()
    stored_fields = {
        field.name.lower(): field
        for field in spark.read.parquet(files.literal(path), mergeSchema=True).schema
    }
    known_fields = [
        (
            field
            if field.name in DAY_PARTITION_COLUMNS
            else stored_fields.get(field.name, field)
        )
        for field in StructType.fromDDL(_SCHEMA)
    ]
    extra_fields = sorted(
        (decode_column_name(field.name), field)
        for name, field in stored_fields.items()
        if name not in KNOWN_COLUMNS
    )
    df = read_table(
        spark,
        files.literal(path),
        StructType([*known_fields, *(field for _, field in extra_fields)]),
    )
    reordered_df = df.select(
        *KNOWN_COLUMNS, *(f"`{field.name}`" for _, field in extra_fields)
    )
    return reordered_df.toDF(*KNOWN_COLUMNS, *(name for name, _ in extra_fields))


def count_report(spark: SparkSession, input_count: int, clean_count: int) -> DataFrame:
    """Build a single-row report of the input, clean and removed record counts."""
    schema = "input_records bigint, clean_records bigint, removed_records bigint"
    return create_small_df(
        spark, [(input_count, clean_count, input_count - clean_count)], schema
    )


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Add the ``year`` and ``date`` partition columns derived from ``file_path``."""
    return df.withColumns(archive_partition_columns(col("file_path")))


def existing_partitions(table: PartitionedTable) -> DataFrame:
    """List the table's partitions with ``stored`` set to true, including those loaded from files with no rows."""
    df = create_small_df(
        table.spark,
        ((int(year), date) for year, date in table.partitions()),
        "year int, date string",
    )
    return df.withColumn("stored", lit(True))


def check_policy(if_exists: str) -> None:
    """Raise ``ValueError`` unless ``if_exists`` is ``skip``, ``refuse`` or ``replace``."""
    if if_exists not in POLICY_ACTIONS:
        raise ValueError(
            f"if_exists must be one of {', '.join(POLICY_ACTIONS)}, not {if_exists!r}"
        )


def process_history(
    spark: SparkSession,
    source: str,
    target: str,
    paths: Sequence[str] | None = None,
    *,
    year: int | None = None,
    infer: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Overwrite the table at ``target``, or a single ``year`` of it, with the cleaned rows of the CSV ``source``.

    For a directory, reads all daily files, or only the given relative ``paths`` regardless of their names. With
    ``year``, other years are ignored in the source and left untouched in the target. With ``infer``, the types of
    the remaining columns are inferred; the resulting table does not support incremental daily loads.

    Returns the ``count_report``. Counts come from scan metrics and the output Parquet footers, so the CSV is read
    once. A bad header, a corrupt file or a source with no daily files fails the job and leaves the table unchanged.
    """
    if paths is None:
        source, daily_files = list_daily_files(spark, source)
        archive_paths = {path: to_archive_path(path) for path in daily_files}
    else:
        archive_paths = {path: path for path in paths}
    if year is not None:
        archive_paths = {
            path: name
            for path, name in archive_paths.items()
            if name.startswith(f"raw/{year}/")
        }
        if not archive_paths:
            raise FileNotFoundError(f"{source} holds no daily CSV file of {year}")
    table = history_table(spark, target)
    observation = Observation()
    raw_df = read_positions_csv(
        spark, source, list(archive_paths), infer=infer, multiline=multiline
    )
    clean_df = clean_positions(raw_df.observe(observation, count("*").alias("records")))
    table.rebuild(
        _with_file_partition_columns(clean_df, archive_paths), year and str(year)
    )
    input_count = observation.get["records"]
    clean_count = table.read().filter(lit(year is None) | (col("year") == year)).count()
    log.info(
        "Stored %d of the %d records of %s in %s",
        clean_count,
        input_count,
        source,
        target,
    )
    return count_report(spark, input_count, clean_count)


def load_days(
    spark: SparkSession,
    source: str,
    archive: str,
    target: str,
    dates: Sequence[str] = (),
    year: int | None = None,
    if_exists: str = "skip",
) -> DataFrame:
    """Load the given ``dates``, defaulting to 1 January of ``year``. See ``process_load_requests``.

    If ``year`` is omitted, each date is looked up in the directory for its own year.
    """
    check_policy(if_exists)
    raw_requests_df = create_small_df(
        spark,
        ((i, year, day, if_exists) for i, day in enumerate(dates or [None], 1)),
        REQUEST_SCHEMA,
    )
    requests_df = raw_requests_df.withColumn(
        "load_year", coalesce("load_year", substring("load_date", 1, 4).try_cast("int"))
    )
    return process_load_requests(
        requests_df, list_archive(spark, source), source, archive, target
    )


def process_load_requests(
    requests_df: DataFrame,
    listing_df: DataFrame,
    source: str,
    archive: str,
    target: str,
) -> DataFrame:
    """Process daily load requests and return each one's ``action`` and its partition's resulting ``stored_records``.

    Each requested file is validated against ``listing_df``, by its header and by decompressing it. It is copied from
    ``source`` to its year's raw directory under ``archive``, cleaned, and written to its daily partition in ``target``.
    A file that is ``missing``, ``empty``, ``damaged`` or has a ``bad_header`` changes nothing and does not block
    other requests. Loading a file is idempotent, so all partitions are batched into one scan and one write.
    """
    spark = requests_df.sparkSession
    table = history_table(spark, target)
    table.recover()
    resolved_df = with_partition_columns(resolve_requests(requests_df)).join(
        existing_partitions(table), list(DAY_PARTITION_COLUMNS), "left"
    )
    actions_df = materialize(
        assign_load_actions(resolved_df.fillna({"stored": False}), listing_df)
    )
    is_valid = col("action").isin("loaded", *POLICY_ACTIONS.values())
    is_write = col("action").isin("loaded", "replaced")
    first_write = F.min(when(is_write, col("request_id"))).alias("first_write")
    # Collects only one row per requested archive file, regardless of the number of requests.
    requested_files = (
        actions_df.filter(is_valid)
        .groupBy("file_path", *DAY_PARTITION_COLUMNS)
        .agg(first_write)
        .collect()
    )
    candidate_paths = {
        row.file_path for row in requested_files if row.first_write is not None
    }
    bad_header_paths = find_bad_header_files(spark, source, sorted(candidate_paths))
    corrupt_paths = copy_files(
        spark, source, archive, sorted(candidate_paths.difference(bad_header_paths))
    )
    valid_paths = sorted(candidate_paths.difference(bad_header_paths, corrupt_paths))
    files_to_load = [row for row in requested_files if row.file_path in valid_paths]

    counts_before = _count_by_partition(table, requested_files)
    clean_df = _with_file_partition_columns(
        clean_positions(read_positions_csv(spark, archive, valid_paths)),
        dict(zip(valid_paths, valid_paths)),
    )
    table.replace(clean_df, [_to_partition(row) for row in files_to_load], gather=False)
    counts_after = _count_by_partition(table, files_to_load)

    count_rows = (
        (
            row.file_path,
            row.first_write,
            counts_before[_to_partition(row)],
            counts_after[_to_partition(row)],
        )
        for row in requested_files
    )
    counts_df = create_small_df(
        spark,
        count_rows,
        "file_path string, first_write bigint, before bigint, after bigint",
    )
    record_count = when(
        col("request_id") >= col("first_write"), col("after")
    ).otherwise(col("before"))
    failure_reason = when(col("file_path").isin(bad_header_paths), "bad_header").when(
        col("file_path").isin(corrupt_paths), "damaged"
    )
    return actions_df.join(counts_df, "file_path", "left").select(
        "request_id",
        "file_path",
        coalesce(failure_reason, "action").alias("action"),
        coalesce(record_count, lit(0)).alias("stored_records"),
    )


def _to_partition(row: Row) -> Partition:
    return str(row.year), row.date


def _count_by_partition(
    table: PartitionedTable, partition_rows: Sequence[Row]
) -> Counter[Partition]:
    counts_df = (
        table.read([_to_partition(row) for row in partition_rows])
        .groupBy(*DAY_PARTITION_COLUMNS)
        .count()
    )
    return Counter({_to_partition(row): row["count"] for row in counts_df.collect()})


def _with_file_partition_columns(
    df: DataFrame, archive_paths: Mapping[str, str]
) -> DataFrame:
    """Map ``file_path`` through ``archive_paths`` and add partition columns, parsing once per file, not per row."""
    lookup_df = with_partition_columns(
        create_small_df(
            df.sparkSession,
            archive_paths.items(),
            "`read from` string, file_path string",
        )
    )
    renamed_df = df.withColumnRenamed("file_path", "read from")
    return lookup_join(renamed_df, lookup_df, ["read from"], "left").drop("read from")
