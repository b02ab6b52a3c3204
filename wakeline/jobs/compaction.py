"""Small-file compaction for streaming job output."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from wakeline.functions.times import utc_day
from wakeline.operators.core.joins import lookup_join
from wakeline.schemas import ORIGIN_COLUMNS
from wakeline.sources.tables import PartitionedTable, create_small_df

# An event takes about 25 bytes in Parquet, which gives files of 200 to 400 MB.
ROWS_PER_FILE = 8_000_000


def compact_events(
    accepted_df: DataFrame, target: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the events into a table partitioned by ``event_day`` and return its contents.

    Each partition is split evenly into ``max(row_count // rows_per_file, 1)`` files, so large partitions are
    written in parallel and none ends up with a small remainder file. Partitions whose file count, row count and
    checksum already match are not rewritten.
    """
    spark = accepted_df.sparkSession
    df = accepted_df.withColumn(
        "event_day", coalesce(utc_day("base_date_time").cast("string"), lit("unknown"))
    )
    table = PartitionedTable(spark, target, df.schema.toDDL(), ("event_day",))
    table.create()
    expected_stats = _summarize_partitions(
        df, greatest(floor(count("*") / rows_per_file), lit(1))
    )
    actual_stats = _summarize_partitions(
        table.read(), count_distinct("_metadata.file_name")
    )
    stale_days = [
        (day,)
        for day in expected_stats | actual_stats
        if expected_stats.get(day) != actual_stats.get(day)
    ]
    file_counts = {
        day: expected_stats[day].files for (day,) in stale_days if day in expected_stats
    }
    *offsets, total_files = accumulate(file_counts.values(), initial=0)
    layout_df = create_small_df(
        spark,
        zip(file_counts, file_counts.values(), offsets),
        "event_day string, files int, first_file int",
    )
    partition_id = col("first_file") + pmod(F.hash(*ORIGIN_COLUMNS), col("files"))
    repartitioned_df = lookup_join(df, layout_df, ["event_day"]).repartitionById(
        total_files or 1, partition_id
    )
    table.replace(repartitioned_df.select(*df.columns), stale_days, gather=False)
    return table.read()


def _summarize_partitions(df: DataFrame, file_count: Column) -> dict[str, Row]:
    """Collect the file count, row count and origin-column checksum for each ``event_day``."""
    stats_df = df.groupBy("event_day").agg(
        file_count.alias("files"), count("*"), bit_xor(xxhash64(*ORIGIN_COLUMNS))
    )
    return {row.event_day: row for row in stats_df.collect()}


def describe_days(compacted_df: DataFrame) -> DataFrame:
    """Count records and distinct origins, vessels and data files per day in a scan of the compacted table."""
    return compacted_df.groupBy("event_day").agg(
        count("*").alias("records"),
        count_distinct("topic", "partition", "offset").alias("origins"),
        count_distinct("mmsi").alias("vessels"),
        count_distinct("_metadata.file_name").alias("data_files"),
    )
