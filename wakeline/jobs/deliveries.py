"""Load delivered files into standalone tables, into daily or yearly history partitions, or as upserts to fixes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct, when

from wakeline.concurrency import run_concurrently
from wakeline.jobs.fix_tables import fix_table
from wakeline.jobs.history import (
    DAY_PARTITION_COLUMNS,
    check_policy,
    count_report,
    history_table,
    existing_partitions,
    with_partition_columns,
)
from wakeline.operators.archive import POLICY_ACTIONS
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.deliveries import (
    LOADED,
    deduplicate_delivered_fixes,
    get_loaded_lines,
    parse_deliveries,
    get_quarantined_lines,
    with_extra_columns,
)
from wakeline.schemas import FIX_KEY, MEASURE_COLUMNS
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import write_table


def load_deliveries(
    lines_df: DataFrame, target: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to ``target`` and all others to ``quarantine_path``, and return both tables."""
    parsed_df = parse_deliveries(lines_df)
    loaded_df, quarantined_df = run_concurrently(
        lines_df.sparkSession,
        lambda: write_table(get_loaded_lines(parsed_df), target),
        lambda: write_table(get_quarantined_lines(parsed_df), quarantine_path),
    )
    return loaded_df, quarantined_df


def load_daily_partitions(
    loaded_df: DataFrame, target: str, if_exists: str = "skip"
) -> DataFrame:
    """Write the loaded lines as whole daily history partitions and return the ``action`` for each ``file_path``.

    A new partition is ``added``. An existing one is ``skipped``, ``refused`` or ``replaced``, according to
    ``if_exists``. Files in all other partitions are left untouched. ``loaded_df`` is scanned more than once.
    """
    check_policy(if_exists)
    table = history_table(loaded_df.sparkSession, target)
    table.recover()
    action = when(col("stored"), POLICY_ACTIONS[if_exists]).otherwise("added")
    partitions_df = with_partition_columns(loaded_df.select("file_path").distinct())
    actions_df = materialize(
        partitions_df.join(
            existing_partitions(table), list(DAY_PARTITION_COLUMNS), "left"
        ).withColumn("action", action)
    )
    to_write_df = actions_df.filter(col("action").isin("added", "replaced")).select(
        "file_path", *DAY_PARTITION_COLUMNS
    )
    table.replace(
        with_extra_columns(lookup_join(loaded_df, to_write_df, ["file_path"])),
        table.partitions_of(to_write_df),
    )
    return actions_df.select("file_path", "action")


def rebuild_year(lines_df: DataFrame, target: str, year: int) -> DataFrame:
    """Overwrite one year of the history table with the valid lines of its files and return the ``count_report``.

    Existing daily partitions of that year with no valid input lines are dropped. Other years are ignored in the
    input and left untouched in the table. If the input cannot be read in full, the table is unchanged.
    """
    spark = lines_df.sparkSession
    parsed_df = materialize(
        parse_deliveries(lines_df)
        .filter(col("file_path").startswith(f"raw/{year}/"))
        .drop("line_text")
    )
    history_df = with_partition_columns(with_extra_columns(get_loaded_lines(parsed_df)))
    history_table(spark, target).rebuild(
        history_df.hint("rebalance", *DAY_PARTITION_COLUMNS), str(year)
    )
    return count_report(
        spark, *parsed_df.agg(count("*"), count_if(col("outcome") == LOADED)).first()
    )


def upsert_fixes(loaded_df: DataFrame, target: str) -> DataFrame:
    """Upsert the loaded lines into the fix table and return the keys of the ``inserted`` or ``updated`` fixes.

    Only partitions with at least one new or changed fix are rewritten.
    """
    table = fix_table(loaded_df.sparkSession, target)
    table.recover()
    updates_df = materialize(deduplicate_delivered_fixes(loaded_df))
    existing_df = table.read(table.partitions_of(updates_df)).select(
        *FIX_KEY, struct(*MEASURE_COLUMNS).alias("stored")
    )
    change_kind = when(col("stored").isNull(), "inserted").when(
        col("stored") != struct(*MEASURE_COLUMNS), "updated"
    )
    diff_df = updates_df.join(existing_df, list(FIX_KEY), "left").select(
        *updates_df.columns, change_kind.alias("change_kind")
    )
    changes_df = materialize(diff_df.filter(col("change_kind").isNotNull()))
    table.upsert(changes_df.drop("change_kind"), FIX_KEY)
    return changes_df.select(*FIX_KEY, "change_kind")
