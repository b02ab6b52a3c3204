"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from wakeline.functions.logic import any_of

# Log-scale bins have a relative width of about 0.4%, so a group has at most a few thousand of them.
_BINS_PER_E_FOLD = 256


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named percentiles of ``value_col`` per key, interpolated linearly at rank ``quantile * (n - 1)``.

    ``df`` must have a ``count`` column with each row's frequency. Spark's built-in ``percentile`` buffers all of
    a group's values in one task's memory. This function instead builds a histogram and sorts only the few bins
    that contain the target ranks.
    """
    value = col(value_col)
    binned = df.select(
        *keys,
        value_col,
        "count",
        (signum(value) * floor(log1p(F.abs(value)) * _BINS_PER_E_FOLD)).alias("_bin")
    )
    ranks = {
        name: (col("_total") - 1) * quantile for name, quantile in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (col("_below") <= rank) & (rank < col("_below") + col("count"))

    def count_preceding(*partition_cols: str, order_col: str) -> Column:
        cumulative_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("count").over(cumulative_window) - col("count")

    target_bins = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("_below", count_preceding(*keys, order_col="_bin"))
        .withColumn("_total", F.sum("count").over(Window.partitionBy(*keys)))
        .filter(
            any_of(
                contains_rank(round_func(rank))
                for rank in ranks.values()
                for round_func in (floor, ceil)
            )
        )
        .drop("count")
    )
    value_counts = binned.groupBy(*keys, "_bin", value_col).agg(
        F.sum("count").alias("count")
    )
    ranked = value_counts.join(target_bins, [*keys, "_bin"]).withColumn(
        "_below", col("_below") + count_preceding(*keys, "_bin", order_col=value_col)
    )

    def interpolate(rank: Column) -> Column:
        low, high = (
            F.max(when(contains_rank(round_func(rank)), value))
            for round_func in (floor, ceil)
        )
        return low + (high - low) * F.max(rank - floor(rank))

    return ranked.groupBy(*keys).agg(
        *(interpolate(rank).alias(name) for name, rank in ranks.items())
    )
