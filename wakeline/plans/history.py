"""Audits, data quality reports and loads for the raw archive and new deliveries."""

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, count_distinct, lit, when

from wakeline.concurrency import run_concurrently
from wakeline.jobs import port_tables
from wakeline.jobs.deliveries import (
    load_deliveries,
    rebuild_year,
    load_daily_partitions,
    upsert_fixes,
)
from wakeline.jobs.fix_tables import build_fix_table, fix_table
from wakeline.jobs.history import (
    KNOWN_COLUMNS,
    history_table,
    read_history,
    with_partition_columns,
)
from wakeline.operators import quality, status
from wakeline.operators.archive import POLICY_ACTIONS, audit_archive
from wakeline.operators.cleaning import build_cleaning_report
from wakeline.operators.deliveries import (
    LINEAGE_COLUMNS,
    LOADED,
    get_loaded_lines,
    parse_deliveries,
)
from wakeline.plans.inputs import Folder, Inputs
from wakeline.schemas import ARCHIVE_COLUMNS, FIX_KEY, MEASURE_COLUMNS
from wakeline.sources.scratch import materialize, scratch_path
from wakeline.sources.transfer import copy_folder


def archive_audit(
    spark: SparkSession,
    folder: Folder,
    first_day: datetime.date = datetime.date(2023, 1, 1),
    last_day: datetime.date = datetime.date(2024, 1, 7),
) -> DataFrame:
    """Audit the archive listing for missing, empty and misnamed files, and report all file sizes."""
    return audit_archive(
        Inputs(spark, folder).table("archive_files"), first_day, last_day
    )


def history_cleaning_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count the rows read, retained and dropped during cleaning, per daily file and overall."""
    return build_cleaning_report(Inputs(spark, folder).table("position_reports"))


def csv_schema_inference(spark: SparkSession, folder: Folder) -> DataFrame:
    """Infer column types for each file and flag type conflicts between files."""
    return quality.infer_column_types(Inputs(spark, folder).table("position_reports"))


def position_quality_rules(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the violation rate of each data quality rule per daily file."""
    return quality.score_files(Inputs(spark, folder).table("position_reports"))


def column_profile(spark: SparkSession, folder: Folder) -> DataFrame:
    """Profile each raw column: missing and distinct counts, value lengths and the most frequent value."""
    return quality.column_profile(Inputs(spark, folder).table("position_reports"))


def duplicate_report_audit(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find duplicate reports and classify them as harmless repeats or conflicting positions."""
    return quality.find_duplicate_reports(Inputs(spark, folder).clean())


def late_report_audit(spark: SparkSession, folder: Folder) -> DataFrame:
    """List the report dates in each file, to show how long to wait for late data before finalizing a day."""
    return quality.compute_file_lateness(Inputs(spark, folder).clean())


def clock_rollover_repair(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return reports dated nearly twenty years early by a GPS week rollover, with corrected timestamps."""
    return quality.repair_rollovers(Inputs(spark, folder).clean())


def status_conflicts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Detect vessel-days whose declared status contradicts the speed, making it unreliable as a label."""
    return status.detect_status_conflicts(Inputs(spark, folder).clean())


def delivery_csv_load(spark: SparkSession, folder: Folder) -> DataFrame:
    """Run ``load_deliveries`` and return every line in the loaded and quarantine tables with its outcome."""
    root = scratch_path(spark, "deliveries")
    lines = Inputs(spark, folder).table("delivery_lines")
    loaded, quarantined = load_deliveries(lines, f"{root}/loaded", f"{root}/quarantine")
    all_lines = loaded.withColumn("outcome", lit(LOADED)).unionByName(
        quarantined, allowMissingColumns=True
    )
    return all_lines.select(*LINEAGE_COLUMNS, "outcome", *ARCHIVE_COLUMNS)


def delivery_day_reload(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report the per-day effect of ``load_daily_partitions`` on the history table under each policy.

    Each policy runs on its own copy of the table, so the three outcomes can be compared before choosing one.
    """
    inputs = Inputs(spark, folder)
    tables = {
        policy: history_table(spark, scratch_path(spark, policy))
        for policy in POLICY_ACTIONS
    }
    original, *copies = tables.values()
    _, loaded = run_concurrently(
        spark,
        lambda: original.overwrite(with_partition_columns(inputs.clean())),
        lambda: _load_deliveries(inputs),
    )
    run_concurrently(
        spark,
        *(partial(copy_folder, spark, original.path, copy.path) for copy in copies),
    )

    def evaluate_policy(policy: str) -> DataFrame:
        actions = load_daily_partitions(loaded, tables[policy].path, policy)
        daily_counts = _count_by_daily_file(tables[policy].read())
        action = coalesce("action", lit("untouched")).alias("action")
        return daily_counts.join(actions, "file_path", "left").select(
            lit(policy).alias("policy"), "file_path", action, "records", "vessels"
        )

    outcomes = run_concurrently(
        spark, *(partial(evaluate_policy, policy) for policy in POLICY_ACTIONS)
    )
    return reduce(lambda a, b: a.unionByName(b), outcomes)


def history_year_rebuild(
    spark: SparkSession, folder: Folder, year: int = 2024
) -> DataFrame:
    """Report the per-day effect on the history table when ``rebuild_year`` replaces one year with the deliveries."""
    inputs = Inputs(spark, folder)
    table = history_table(spark, scratch_path(spark, "history"))
    table.overwrite(with_partition_columns(inputs.clean()))
    counts_before = materialize(
        table.read().groupBy("file_path").agg(count("*").alias("records_before"))
    )
    rebuild_year(inputs.table("delivery_lines"), table.path, year)
    daily_counts = with_partition_columns(
        counts_before.join(
            _count_by_daily_file(table.read()), "file_path", "full"
        ).fillna(0)
    )
    action = (
        when(col("year") != year, "untouched")
        .when(col("records") > 0, "rebuilt")
        .otherwise("removed")
    )
    return daily_counts.select(
        "file_path", action.alias("action"), "records_before", "records", "vessels"
    )


def history_extra_columns(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return delivered rows via ``read_history``, with columns found in only some files as name and value arrays."""
    path = scratch_path(spark, "history")
    load_daily_partitions(_load_deliveries(Inputs(spark, folder)), path)
    history = read_history(spark, path)
    extra_names = history.columns[len(KNOWN_COLUMNS) :]
    extra_aliases = [f"extra_{index}" for index in range(len(extra_names))]
    return history.toDF(*KNOWN_COLUMNS, *extra_aliases).select(
        *LINEAGE_COLUMNS,
        *ARCHIVE_COLUMNS,
        lit(extra_names).cast("array<string>").alias("extra_names"),
        array(*extra_aliases).cast("array<string>").alias("extra_values"),
    )


def delivery_upsert(spark: SparkSession, folder: Folder) -> DataFrame:
    """Merge the deliveries with ``upsert_fixes`` and return the fix table with each row's change type."""
    inputs = Inputs(spark, folder)
    path = scratch_path(spark, "fixes")
    _, loaded = run_concurrently(
        spark,
        lambda: build_fix_table(inputs.clean(), path),
        lambda: _load_deliveries(inputs),
    )
    changes = upsert_fixes(loaded, path)
    merged = fix_table(spark, path).read().join(changes, list(FIX_KEY), "left")
    return merged.select(
        *FIX_KEY,
        *MEASURE_COLUMNS,
        coalesce("change_kind", lit("unchanged")).alias("change_kind"),
    )


def nightly_analytics_refresh(spark: SparkSession, folder: Folder) -> DataFrame:
    """Run ``refresh_port_tables`` on the deliveries and return current and deleted port calls with change types."""
    inputs = Inputs(spark, folder)
    root = scratch_path(spark, "nightly")
    fixes_path = f"{root}/fixes"
    ports = inputs.table("ports")
    tables = port_tables.PortTables(spark, root)
    fixes, loaded = run_concurrently(
        spark,
        lambda: build_fix_table(inputs.clean(), fixes_path),
        lambda: _load_deliveries(inputs),
    )
    port_tables.build_port_tables(fixes, ports, tables)
    changes = port_tables.refresh_port_tables(loaded, fixes_path, ports, tables)
    join_keys = list(port_tables.PORT_CALL_KEY)
    calls = tables.with_voyage(tables.calls.read().drop("day")).join(
        changes.select(*join_keys, "change_kind"), join_keys, "left"
    )
    return calls.fillna({"change_kind": "unchanged"}).unionByName(
        changes.filter("change_kind = 'deleted'")
    )


def _count_by_daily_file(history: DataFrame) -> DataFrame:
    return history.groupBy("file_path").agg(
        count("*").alias("records"), count_distinct("mmsi").alias("vessels")
    )


def _load_deliveries(inputs: Inputs) -> DataFrame:
    return materialize(
        get_loaded_lines(parse_deliveries(inputs.table("delivery_lines")))
    )
