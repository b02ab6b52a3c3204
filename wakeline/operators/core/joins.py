"""Skew-aware joins that broadcast based on measured size and otherwise salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wakeline.functions.logic import any_of
from wakeline.functions.times import time_bucket
from wakeline.sources.scratch import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
# Target rows per shard of a key, for lookups (few matches per row) and pair joins (up to thousands per row).
LOOKUP_SHARD_ROWS = 1_000_000
PAIR_SHARD_ROWS = 2_000
STREAM_SHARDS = 16
# Null keys have no matches to replicate, so their rows are spread over more shards than there are tasks.
NULL_KEY_SHARDS = 1 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the measured in-memory size of ``rows`` is at most ``BROADCAST_BYTES``.

    The optimiser's own estimate is based on file sizes and ignores exploded rows and collected arrays.
    """
    return (
        rows.agg(F.sum(_estimate_byte_size(struct("*"), rows.schema))).first()[0] or 0
    ) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed table to a lookup with few rows per key. ``how`` must not be right or full."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    if rows.isStreaming:
        # A stream cannot be counted in advance, so every key gets the same number of shards.
        shard_count_column = {"_shards": lit(STREAM_SHARDS)}
        return _join_shards(
            rows.withColumns(shard_count_column),
            lookup.withColumns(shard_count_column),
            on,
            how,
        )
    return sharded_join(rows, lookup, on, how, LOOKUP_SHARD_ROWS)


def shuffled_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, for a lookup that grows with the input. The lookup is computed once and never broadcast.

    A key is salted once it exceeds the average row count per shuffle partition. ``rows`` should be materialized.
    """
    rows_per_partition = 1 + rows.count() // int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return sharded_join(
        rows, lookup, on, how, min(rows_per_partition, LOOKUP_SHARD_ROWS)
    )


def sharded_join(
    rows: DataFrame, right: DataFrame, on: Sequence[str], how: str, rows_per_shard: int
) -> DataFrame:
    """Run a salted shuffle join that splits each key's ``rows`` into shards of about ``rows_per_shard``.

    Only the hot keys' rows in ``right`` are replicated, once per shard. ``rows`` is read more than once.
    """
    shard_counts = rows.groupBy(*on).agg(
        ceil(count("*") / rows_per_shard).cast("int").alias("_shards")
    )
    hot_keys = materialize(shard_counts.filter(col("_shards") > 1))
    if hot_keys.isEmpty():
        return rows.join(right.hint("merge"), list(on), how)
    hot_keys = (
        broadcast(hot_keys) if fits_broadcast(hot_keys) else hot_keys.hint("merge")
    )
    rows, right = (
        side.join(hot_keys, list(on), "left").fillna({"_shards": 1})
        for side in (rows, right)
    )
    num_shards = when(any_of(map(isnull, on)), NULL_KEY_SHARDS).otherwise(
        col("_shards")
    )
    return _join_shards(rows.withColumn("_shards", num_shards), right, on, how)


def range_join(
    rows: DataFrame,
    periods: DataFrame,
    on: Sequence[str],
    time_col: str,
    bounds: tuple[str, str],
    bucket_seconds: int,
) -> DataFrame:
    """Join each row to the periods with the same key whose inclusive ``bounds`` contain its ``time_col``.

    Each period is exploded into the time buckets it overlaps, making this an equi-join on key and bucket.
    Choose ``bucket_seconds`` so that a bucket holds a bounded number of rows and only a few periods per key.
    """
    start, end = bounds
    bucketed_periods = periods.withColumn(
        "_slot",
        explode(
            sequence(
                time_bucket(start, bucket_seconds), time_bucket(end, bucket_seconds)
            )
        ),
    )
    return (
        rows.withColumn("_slot", time_bucket(time_col, bucket_seconds))
        .join(bucketed_periods, [*on, "_slot"])
        .filter(col(time_col).between(col(start), col(end)))
        .drop("_slot")
    )


def _join_shards(
    rows: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    # Salt with a hash rather than a random number so that a retried task assigns each row to the same shard.
    hash_cols = (
        to_json(name) if "map<" in dtype else name for name, dtype in rows.dtypes
    )
    salted = rows.withColumn("_shard", pmod(F.hash(*hash_cols), col("_shards"))).drop(
        "_shards"
    )
    replicated = right.withColumn(
        "_shard", explode(sequence(lit(0), col("_shards") - 1))
    ).drop("_shards")
    return salted.join(replicated.hint("merge"), [*on, "_shard"], how).drop("_shard")


def _estimate_byte_size(value: Column, kind: DataType) -> Column | int:
    """Estimate the bytes a value occupies in a Tungsten row. Fixed-width types return a plain ``int``."""
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + 16
    if isinstance(kind, StructType):
        return lit(
            sum(
                _estimate_byte_size(value[field.name], field.dataType) for field in kind
            )
            + 16
        )
    if isinstance(kind, MapType):
        keys_type = ArrayType(kind.keyType)
        values_type = ArrayType(kind.valueType)
        return _estimate_byte_size(map_keys(value), keys_type) + _estimate_byte_size(
            map_values(value), values_type
        )
    if isinstance(kind, ArrayType):
        total_bytes = aggregate(
            value,
            lit(16).cast("bigint"),
            lambda acc, x: acc + _estimate_byte_size(x, kind.elementType),
        )
        return coalesce(total_bytes, lit(8))
    return 8
