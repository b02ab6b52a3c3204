"""Skew-resistant lag/lead, run detection and running aggregates that never sort a whole key in one task.

A window partitioned by vessel would send a shared default id, with up to a third of all rows, to a single
task. Instead, each window is partitioned by key and *block*, such as a day. A second, small window over just
the first and last row of each block propagates results across block boundaries. The results are exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from wakeline.functions.logic import all_of, is_true

RunPredicate = Callable[[Column, Column], Column]
Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class Ordering:
    """The partition, sort and block columns of a window operation.

    ``by`` must order the rows of each combination of ``keys`` without ties. ``block`` names a column that is
    non-decreasing in ``by`` and has a bounded number of rows per value. None of these columns may be null.
    """

    keys: tuple[str, ...]
    by: str
    block: str

    def in_block(self) -> WindowSpec:
        """Return an ordered window partitioned by key and block."""
        return Window.partitionBy(*self.keys, self.block).orderBy(self.by)

    def across_blocks(self) -> WindowSpec:
        """Return an ordered window partitioned by key. Use it only on a few rows per block."""
        return Window.partitionBy(*self.keys).orderBy(self.by)


def with_neighbours(
    df: DataFrame, ordering: Ordering, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the ``previous`` and ``next`` row within each key as structs of ``ordering.by`` and ``value_cols``.

    The input is shuffled once, and both branches of the plan reuse that exchange.
    """
    current_row = struct(ordering.by, *value_cols)
    block_window = ordering.in_block()
    key_window = ordering.across_blocks()
    windowed = df.withColumns(
        {
            "previous": lag(current_row).over(block_window),
            "next": lead(current_row).over(block_window),
            "_at_end": lag(ordering.by).over(block_window).isNull()
            | lead(ordering.by).over(block_window).isNull(),
        }
    )
    boundary_rows = windowed.filter("_at_end").withColumns(
        {
            "previous": coalesce("previous", lag(current_row).over(key_window)),
            "next": coalesce("next", lead(current_row).over(key_window)),
        }
    )
    return windowed.filter(~col("_at_end")).unionByName(boundary_rows).drop("_at_end")


def with_bounded_lag(
    df: DataFrame, ordering: Ordering, max_block: Column, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add only ``previous``, with each row visible to its successor no later than block ``max_block``.

    ``max_block`` is the row's own block or the next one, in which case the row is replicated there. ``previous`` is null
    if that row is not visible in the current block. Uses a single window and leaves the rows partitioned by block.
    """
    current_block = col(ordering.block)
    blocks = posexplode(
        when(max_block > current_block, array(current_block, max_block)).otherwise(
            array(current_block)
        )
    )
    replicated = df.select(
        *df.drop(ordering.block).columns, blocks.alias("_lent", ordering.block)
    )
    lagged = replicated.withColumn(
        "previous", lag(struct(ordering.by, *value_cols)).over(ordering.in_block())
    )
    return lagged.filter("_lent = 0").select(*df.columns, "previous")


def collapse_runs(
    df: DataFrame,
    ordering: Ordering,
    is_same_run: RunPredicate,
    value_cols: Sequence[str] = (),
    measures: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Return one row per maximal run in which ``is_same_run(previous, current)`` holds for all adjacent rows.

    The result contains the keys, the run's ``first`` and ``last`` row as structs of ``ordering.by`` and
    ``value_cols``, its row count as ``rows``, and the aggregate of each column in ``measures``. Aggregates
    are reapplied to partial results, so they must be sum, min or max.
    """
    keys = ordering.keys
    order_col = ordering.by
    block = ordering.block
    fields = (order_col, *value_cols)
    current_row = struct(*fields)
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in (measures or {}).items()
    ]

    partial_runs = (
        _number_runs(df, ordering.in_block(), is_same_run, current_row, current_row)
        .withColumn("_closes", lead(order_col).over(ordering.in_block()).isNull())
        .groupBy(*keys, block, "_run")
        .agg(
            _get_boundary_row(min_by, fields).alias("first"),
            _get_boundary_row(max_by, fields).alias("last"),
            count("*").alias("rows"),
            F.max("_closes").alias("_closes"),
            *agg_exprs,
        )
    )
    # Only a block's first and last partial runs can cross its boundaries. They share one window partition per key
    # (null ``_lane``), where two from the same block must not merge. All other runs stay partitioned by block.
    partitioned_runs = partial_runs.withColumn(
        "_lane", when((col("_run") > 1) & ~col("_closes"), col(block))
    )
    numbered_runs = _number_runs(
        partitioned_runs,
        Window.partitionBy(*keys, "_lane").orderBy(f"first.{order_col}"),
        lambda previous, current: (previous[block] != current[block])
        & is_same_run(previous["last"], current["first"]),
        struct(block, "first"),
        struct(block, "last"),
    )
    runs = numbered_runs.groupBy(*keys, "_lane", "_run").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("rows").alias("rows"),
        *agg_exprs,
    )
    return runs.drop("_lane", "_run")


def label_runs(
    df: DataFrame,
    ordering: Ordering,
    is_same_run: RunPredicate,
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Detect runs like ``collapse_runs``, but keep every row, with the ordering columns and ``value_cols``.

    Adds ``run_no``, the 1-based run number within the key, and two structs of ``ordering.by`` and
    ``value_cols``: the run's ``first`` row, and the ``previous`` row in the run (null for the first row).
    """
    keys = ordering.keys
    order_col = ordering.by
    block = ordering.block
    fields = (order_col, *value_cols)
    current_row = struct(*fields)
    block_window = ordering.in_block()
    key_window = ordering.across_blocks()
    is_run_start = ~col("_linked")

    # Spark reuses an exchange only if both branches have the same plan below it. Without this step, the optimiser
    # would prune their columns differently and push the join's null checks into just one of them.
    df = df.select(*keys, block, *fields).filter(
        all_of(col(name).isNotNull() for name in (*keys, block))
    )
    numbered_rows = _number_runs(
        df, block_window, is_same_run, current_row, current_row
    ).withColumn(
        "first",
        last(when(is_run_start, current_row), ignorenulls=True).over(
            _cumulative_frame(block_window)
        ),
    )
    block_summaries = numbered_rows.groupBy(*keys, block).agg(
        F.min(order_col).alias(order_col),
        count_if(is_run_start).alias("_runs"),
        _get_boundary_row(min_by, fields).alias("_head"),
        _get_boundary_row(max_by, fields).alias("_tail"),
        _get_boundary_row(max_by, fields, when(is_run_start, col(order_col))).alias(
            "_tail_first"
        ),
    )
    new_run_count = col("_runs") - col("_joined").cast("int")
    open_run_start = last(when(new_run_count > 0, col("_tail_first")), ignorenulls=True)
    boundary_state = (
        block_summaries.withColumn("_before", lag("_tail").over(key_window))
        .withColumn("_joined", is_true(is_same_run(col("_before"), col("_head"))))
        .select(
            *keys,
            block,
            "_before",
            "_joined",
            (
                F.sum(new_run_count).over(_cumulative_frame(key_window)) - col("_runs")
            ).alias("_earlier_runs"),
            open_run_start.over(_preceding_frame(key_window)).alias("_open_first"),
        )
    )
    is_continued_run = col("_joined") & (col("_run") == 1)
    return numbered_rows.join(boundary_state.hint("merge"), [*keys, block]).select(
        *df.columns,
        (col("_earlier_runs") + col("_run")).alias("run_no"),
        when(is_continued_run, col("_open_first"))
        .otherwise(col("first"))
        .alias("first"),
        when(col("_linked"), col("_previous"))
        .when(is_continued_run, col("_before"))
        .alias("previous"),
    )


def with_preceding_max(
    df: DataFrame, ordering: Ordering, column: str, output_col: str
) -> DataFrame:
    """Add the running maximum of ``column`` per key, excluding the current row. ``df`` is read twice."""
    keys = ordering.keys
    order_col = ordering.by
    block = ordering.block
    block_maxima = df.groupBy(*keys, block).agg(
        F.min(order_col).alias(order_col), F.max(column).alias("_peak")
    )
    preceding_maxima = block_maxima.select(
        *keys,
        block,
        F.max("_peak").over(_preceding_frame(ordering.across_blocks())).alias("_peak"),
    )
    max_in_block = F.max(column).over(_preceding_frame(ordering.in_block()))
    joined = df.join(preceding_maxima.hint("merge"), [*keys, block])
    return joined.withColumn(output_col, greatest(max_in_block, "_peak")).drop("_peak")


def with_running_sum(
    df: DataFrame, ordering: Ordering, column: str, output_col: str
) -> DataFrame:
    """Add the running sum of ``column`` per key, including the current row. ``df`` is read twice."""
    keys = ordering.keys
    order_col = ordering.by
    block = ordering.block
    block_sums = df.groupBy(*keys, block).agg(
        F.min(order_col).alias(order_col), F.sum(column).alias("_sum")
    )
    preceding_sum = coalesce(
        F.sum("_sum").over(_preceding_frame(ordering.across_blocks())), lit(0)
    )
    joined = df.join(
        block_sums.select(*keys, block, preceding_sum.alias("_sum")).hint("merge"),
        [*keys, block],
    )
    return joined.withColumn(
        output_col,
        col("_sum") + F.sum(column).over(_cumulative_frame(ordering.in_block())),
    ).drop("_sum")


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _get_boundary_row(
    agg_func: Callable[..., Column],
    fields: Sequence[str],
    order_by: Column | None = None,
) -> Column:
    """Return a group's first or last row. Aggregating per field allows a hash aggregate; a struct would need a sort."""
    return struct(
        *(
            agg_func(name, fields[0] if order_by is None else order_by).alias(name)
            for name in fields
        )
    )


def _number_runs(
    df: DataFrame,
    window: WindowSpec,
    is_same_run: RunPredicate,
    head: Column,
    tail: Column,
) -> DataFrame:
    """Number the runs in each window partition from 1, comparing each row's ``head`` with the previous row's ``tail``."""
    return (
        df.withColumn("_previous", lag(tail).over(window))
        .withColumn(
            "_linked",
            is_true(col("_previous").isNotNull() & is_same_run(col("_previous"), head)),
        )
        .withColumn(
            "_run", F.sum((~col("_linked")).cast("int")).over(_cumulative_frame(window))
        )
    )
