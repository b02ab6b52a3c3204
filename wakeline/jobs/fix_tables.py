"""Base tables of position fixes for downstream analytics, partitioned by ``fix_day``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.fixes import (
    deduplicate_by_min_position,
    tag_source,
    track_fixes,
    unify,
)
from wakeline.schemas import MOTION_SCHEMA
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import PartitionedTable

_FIX_SCHEMA = f"mmsi bigint, fix_time timestamp, {MOTION_SCHEMA}, heading double"


def fix_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of historical fixes."""
    return PartitionedTable(spark, path, f"{_FIX_SCHEMA}, fix_day date", ("fix_day",))


def unified_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of fixes from both history and the live log, each tagged with its ``source``."""
    return PartitionedTable(
        spark, path, f"{_FIX_SCHEMA}, source string, fix_day date", ("fix_day",)
    )


def build_fix_table(clean_df: DataFrame, target: str) -> DataFrame:
    """Overwrite the table at ``target`` with the fixes from cleaned history and return its contents."""
    table = fix_table(clean_df.sparkSession, target)
    table.overwrite(track_fixes(clean_df))
    return table.read()


def upsert_fix_table(clean_df: DataFrame, target: str) -> DataFrame:
    """Upsert the fixes from newly loaded history, giving the same result as a full rebuild.

    Only partitions that receive new rows are rewritten, including earlier ones with late-arriving data.
    """
    table = fix_table(clean_df.sparkSession, target)
    table.merge(
        materialize(track_fixes(clean_df)),
        lambda existing_df, new_df: deduplicate_by_min_position(
            existing_df.unionByName(new_df)
        ),
    )
    return table.read()


def merge_positions(
    spark: SparkSession,
    target: str,
    history: DataFrame | None = None,
    live: DataFrame | None = None,
) -> DataFrame:
    """Merge fixes from either or both sources into the unified table. The merge is idempotent and order-independent."""
    table = unified_table(spark, target)
    source_dfs = [
        tag_source(df, name)
        for name, df in (("history", history), ("live", live))
        if df is not None
    ]
    if not source_dfs:
        return table.read()
    incoming_df = reduce(unify, source_dfs)
    if table.exists():
        table.merge(materialize(incoming_df), unify)
    else:
        table.append(incoming_df)
    return table.read()
