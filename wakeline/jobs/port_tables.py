"""Incrementally maintain port call and voyage tables so they match a full rebuild as fixes are added or corrected."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnotnull, isnull, struct, when

from wakeline.concurrency import run_concurrently
from wakeline.functions.logic import is_true
from wakeline.functions.times import seconds_between, utc_day
from wakeline.jobs.deliveries import upsert_fixes
from wakeline.jobs.fix_tables import fix_table
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.fixes import get_valid_positions
from wakeline.operators.port_calls import MAX_CALL_SILENCE, port_calls, port_voyages
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import PartitionedTable

PORT_CALL_KEY = ("mmsi", "arrival")
VOYAGE_VALUE_COLUMNS = ("origin_id", "distance_km")

_COMMON_SCHEMA = "mmsi bigint, arrival timestamp, departure timestamp"
_PORT_CALL_SCHEMA = f"{_COMMON_SCHEMA}, port_id bigint, fixes bigint"
_VOYAGE_SCHEMA = f"{_COMMON_SCHEMA}, origin_id bigint, destination_id bigint, hours double, distance_km double, complete boolean"


@dataclass(frozen=True)
class PortTables:
    """The ``port_calls`` and ``port_voyages`` tables under ``root``, both partitioned by arrival ``day``."""

    spark: SparkSession
    root: str

    @property
    def calls(self) -> PartitionedTable:
        """The ``port_calls`` table."""
        return PartitionedTable(
            self.spark,
            f"{self.root}/port_calls",
            f"{_PORT_CALL_SCHEMA}, day date",
            ("day",),
        )

    @property
    def voyages(self) -> PartitionedTable:
        """The ``port_voyages`` table."""
        return PartitionedTable(
            self.spark,
            f"{self.root}/port_voyages",
            f"{_VOYAGE_SCHEMA}, day date",
            ("day",),
        )

    def with_voyage(self, calls: DataFrame) -> DataFrame:
        """Add the origin and distance of each call's stored inbound voyage, or nulls if there is none."""
        return calls.join(
            self.voyages.read().select(*PORT_CALL_KEY, *VOYAGE_VALUE_COLUMNS),
            list(PORT_CALL_KEY),
            "left",
        )


def build_port_tables(fixes: DataFrame, ports: DataFrame, tables: PortTables) -> None:
    """Rebuild the port call and voyage tables from all fixes."""
    run_concurrently(
        tables.spark,
        lambda: tables.calls.overwrite(_with_arrival_day(port_calls(fixes, ports))),
        lambda: tables.voyages.overwrite(_with_arrival_day(port_voyages(fixes, ports))),
    )


def refresh_port_tables(
    updates: DataFrame, fixes_path: str, ports: DataFrame, tables: PortTables
) -> DataFrame:
    """Upsert ``updates`` into the fix table at ``fixes_path`` and recompute the affected calls and voyages.

    Returns the ``inserted``, ``updated`` and ``deleted`` calls with their pre-refresh call and voyage values.
    The refresh scope depends on the input rows, not on what the upsert changed, so a retry completes an interrupted run.
    """
    upsert_fixes(updates, fixes_path)
    run_concurrently(tables.spark, tables.calls.recover, tables.voyages.recover)
    periods = materialize(
        _affected_periods(get_valid_positions(updates), tables.calls.read())
    )
    tracks = materialize(
        _filter_to_periods(fix_table(tables.spark, fixes_path).read(), periods)
    )

    def compute_changes(
        table: PartitionedTable, recomputed: DataFrame, start_col: str
    ) -> DataFrame:
        stored = lookup_join(table.read(), periods, ["mmsi"]).filter(
            _is_within_period(start_col) & _is_within_period("arrival")
        )
        values = struct(*recomputed.drop(*PORT_CALL_KEY).columns)
        old = stored.select(*PORT_CALL_KEY, values.alias("old"))
        new = recomputed.select(*PORT_CALL_KEY, values.alias("new"))
        return materialize(
            _with_arrival_day(
                old.join(new, list(PORT_CALL_KEY), "full").filter("NOT old <=> new")
            )
        )

    call_changes, voyage_changes = run_concurrently(
        tables.spark,
        lambda: compute_changes(tables.calls, port_calls(tracks, ports), "arrival"),
        lambda: compute_changes(
            tables.voyages, port_voyages(tracks, ports), "departure"
        ),
    )
    change_kind = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    report = materialize(
        tables.with_voyage(
            call_changes.select(
                *PORT_CALL_KEY, change_kind.alias("change_kind"), "old.*"
            )
        )
    )
    run_concurrently(
        tables.spark,
        lambda: _apply(tables.calls, call_changes),
        lambda: _apply(tables.voyages, voyage_changes),
    )
    return report


def _affected_periods(updates: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the period to recompute for each updated vessel as ``since`` and ``until``; null means unbounded.

    A call more than ``MAX_CALL_SILENCE`` before or after all updates is unaffected, as is everything beyond it.
    """
    update_ranges = materialize(
        updates.groupBy("mmsi").agg(
            F.min("fix_time").alias("first"), F.max("fix_time").alias("last")
        )
    )
    bounds = (
        lookup_join(calls, update_ranges, ["mmsi"])
        .groupBy("mmsi")
        .agg(
            F.max(
                when(
                    seconds_between("departure", "first") > MAX_CALL_SILENCE,
                    col("arrival"),
                )
            ).alias("since"),
            F.min(
                when(
                    seconds_between("last", "arrival") > MAX_CALL_SILENCE,
                    col("departure"),
                )
            ).alias("until"),
        )
    )
    return update_ranges.select("mmsi").join(bounds, "mmsi", "left")


def _filter_to_periods(fixes: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter fixes to their vessel's period, pruning day partitions before the earliest period."""
    first_day = periods.agg(
        when(every(isnotnull("since")), utc_day(F.min("since")))
    ).first()[0]
    recent_fixes = fixes.filter(col("fix_day") >= first_day) if first_day else fixes
    return (
        lookup_join(recent_fixes, periods, ["mmsi"])
        .filter(_is_within_period("fix_time"))
        .select(fixes.columns)
    )


def _is_within_period(time_col: str) -> Column:
    return ~is_true(col(time_col) < col("since")) & ~is_true(
        col(time_col) > col("until")
    )


def _apply(table: PartitionedTable, changes: DataFrame) -> None:
    upserts = changes.filter("new IS NOT NULL").select(*PORT_CALL_KEY, "new.*", "day")
    table.replace_keys(changes.select(*PORT_CALL_KEY, "day"), upserts)


def _with_arrival_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day("arrival"))
