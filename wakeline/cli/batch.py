"""CLI commands for loading, merging and exporting historical data."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import substring_index

from wakeline.cli.options import (
    CommandRegistry,
    Options,
    option,
    period,
    required_option,
    show,
)
from wakeline.jobs import deliveries, exports, fix_tables, history, port_tables
from wakeline.operators import archive
from wakeline.operators.vessels import vessel_registry
from wakeline.sources.archive import list_archive
from wakeline.sources.tables import read_table, write_table

commands = CommandRegistry()

_ARCHIVE_OPTION = required_option("--archive", "the folder that holds raw/<year>/")
_HISTORY_OPTION = required_option("--history", "the history table")
_FIXES_OPTION = required_option("--fixes", "the table of fixes")
_LINES_OPTION = required_option("--lines", "the delivered lines")
_PORT_TABLE_OPTIONS = required_option("--ports", "the table of ports"), required_option(
    "--root", "the folder of the call and voyage tables"
)
_LOADED_OPTION = required_option("--loaded", "the table of loaded lines")
_IF_EXISTS_OPTION = option(
    "--if-exists",
    "what to do with a stored day",
    choices=archive.POLICY_ACTIONS,
    default="skip",
)


@commands.add(
    required_option("--source", "a daily CSV file or a folder of them"),
    _HISTORY_OPTION,
    option("--year", "replace only this year of the table", type=int),
    option(
        "--infer",
        "guess the types of the other columns, in a further pass",
        action="store_true",
    ),
    option(
        "--single-line",
        "no field holds a line break, so plain files can be split",
        action="store_true",
    ),
)
def process_history(spark: SparkSession, options: Options) -> None:
    """Clean all daily CSV files and overwrite the history table, or one year of it."""
    job_options = {
        "year": options.year,
        "infer": options.infer,
        "multiline": not options.single_line,
    }
    show(history.process_history(spark, options.source, options.history, **job_options))


@commands.add(
    required_option("--source", "the download folder, laid out like the archive"),
    _ARCHIVE_OPTION,
    _HISTORY_OPTION,
    option("--year", "default: the date's year, or 2024", type=int),
    option(
        "--date",
        "repeatable; default: 1 January of the year",
        action="append",
        default=[],
    ),
    _IF_EXISTS_OPTION,
)
def load_days(spark: SparkSession, options: Options) -> bool:
    """Validate, archive, clean and load individual daily files."""
    report_df = history.load_days(
        spark,
        options.source,
        options.archive,
        options.history,
        options.date,
        options.year,
        options.if_exists,
    )
    show(report_df.orderBy("request_id"))
    return not report_df.filter(
        "action NOT IN ('loaded', 'replaced', 'skipped')"
    ).isEmpty()


@commands.add(_ARCHIVE_OPTION, period)
def audit_archive(spark: SparkSession, options: Options) -> bool:
    """List missing, empty and misnamed files in the raw archive."""
    audit_df = archive.audit_archive(
        list_archive(spark, options.archive), options.first_day, options.last_day
    )
    issues_df = audit_df.filter("status != 'ok'")
    show(issues_df.orderBy("file_path"))
    return not issues_df.isEmpty()


@commands.add(
    _LINES_OPTION,
    _LOADED_OPTION,
    required_option("--quarantine", "the table of other lines"),
)
def load_deliveries(spark: SparkSession, options: Options) -> None:
    """Parse delivered CSV lines and quarantine the malformed ones."""
    _, quarantined_df = deliveries.load_deliveries(
        read_table(spark, options.lines), options.loaded, options.quarantine
    )
    show(quarantined_df.groupBy("outcome").count())


@commands.add(_LOADED_OPTION, _HISTORY_OPTION, _IF_EXISTS_OPTION)
def reload_days(spark: SparkSession, options: Options) -> bool:
    """Write loaded lines to the history table as complete daily partitions."""
    report_df = deliveries.load_daily_partitions(
        read_table(spark, options.loaded), options.history, options.if_exists
    )
    show(report_df.orderBy("file_path"))
    return not report_df.filter("action = 'refused'").isEmpty()


@commands.add(
    _LINES_OPTION,
    _HISTORY_OPTION,
    required_option("--year", "the year to replace", type=int),
)
def rebuild_year(spark: SparkSession, options: Options) -> None:
    """Overwrite one year of the history table with delivered CSV lines."""
    show(
        deliveries.rebuild_year(
            read_table(spark, options.lines), options.history, options.year
        )
    )


@commands.add(
    _HISTORY_OPTION,
    _FIXES_OPTION,
    option("--date", "repeatable; only add these days' files", action="append"),
)
def build_fixes(spark: SparkSession, options: Options) -> None:
    """Build the fix table from the history table, or upsert newly loaded days into it."""
    history_df = read_table(spark, options.history)
    if options.date:
        fix_tables.upsert_fix_table(
            history_df.filter(substring_index("date", "~", 1).isin(options.date)),
            options.fixes,
        )
    else:
        fix_tables.build_fix_table(history_df, options.fixes)


@commands.add(_LOADED_OPTION, _FIXES_OPTION)
def upsert_fixes(spark: SparkSession, options: Options) -> None:
    """Upsert loaded lines into the fix table as corrections."""
    show(
        deliveries.upsert_fixes(read_table(spark, options.loaded), options.fixes)
        .groupBy("change_kind")
        .count()
    )


@commands.add(_FIXES_OPTION, *_PORT_TABLE_OPTIONS)
def build_port_tables(spark: SparkSession, options: Options) -> None:
    """Build the port call and voyage tables from all fixes."""
    fixes_df = read_table(spark, options.fixes)
    ports_df = read_table(spark, options.ports)
    port_tables.build_port_tables(
        fixes_df, ports_df, port_tables.PortTables(spark, options.root)
    )


@commands.add(_LOADED_OPTION, _FIXES_OPTION, *_PORT_TABLE_OPTIONS)
def refresh_port_tables(spark: SparkSession, options: Options) -> None:
    """Upsert loaded lines into the fix table and refresh the port call and voyage tables."""
    loaded_df = read_table(spark, options.loaded)
    ports_df = read_table(spark, options.ports)
    changes_df = port_tables.refresh_port_tables(
        loaded_df, options.fixes, ports_df, port_tables.PortTables(spark, options.root)
    )
    show(changes_df.groupBy("change_kind").count())


@commands.add(
    option("--fixes", "the table of fixes from history"),
    option("--live-fixes", "the table of live fixes"),
    required_option("--target", "the unified table"),
)
def merge_positions(spark: SparkSession, options: Options) -> None:
    """Merge historical fixes, live fixes or both into one table."""
    source_dfs = (
        path and read_table(spark, path) for path in (options.fixes, options.live_fixes)
    )
    fix_tables.merge_positions(spark, options.target, *source_dfs)


@commands.add(_HISTORY_OPTION, required_option("--vessels", "the vessel table"))
def build_vessels(spark: SparkSession, options: Options) -> None:
    """Build the vessel table from the history table."""
    write_table(vessel_registry(read_table(spark, options.history)), options.vessels)


@commands.add(
    _FIXES_OPTION,
    required_option("--subscriptions", "the table of boxes"),
    period,
    required_option("--target", "the folder"),
)
def extract(spark: SparkSession, options: Options) -> None:
    """Export the fixes in each subscriber's bounding boxes as CSV files for a date range."""
    fixes_df = read_table(spark, options.fixes)
    subscriptions_df = read_table(spark, options.subscriptions)
    exports.export_extracts(
        fixes_df, subscriptions_df, options.first_day, options.last_day, options.target
    )


@commands.add(_FIXES_OPTION, required_option("--target", "the folder"))
def export_lines(spark: SparkSession, options: Options) -> None:
    """Export continuous tracks as GeoJSON features."""
    exports.export_track_lines(read_table(spark, options.fixes), options.target)
