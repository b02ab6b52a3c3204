"""Tests that incrementally refreshed port calls and voyages match a full rebuild."""

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import (
    Fix,
    at,
    data_files,
    reference_rows,
    make_reports_df,
    report,
    collect_sorted,
)
from wakeline.jobs import port_tables
from wakeline.jobs.deliveries import upsert_fixes
from wakeline.jobs.fix_tables import build_fix_table, fix_table
from wakeline.operators.cleaning import clean_positions
from wakeline.operators.port_calls import port_calls, port_voyages
from wakeline.plans.definitions import build_definition_sql
from wakeline.plans.inputs import SCHEMAS
from wakeline.sources.tables import create_small_df

HOUR, DAY = 3_600, 86_400


def make_port_call_fixes(mmsi, port_id, start_seconds, hours):
    return [Fix(mmsi, start_seconds + n * HOUR, port_id, 0) for n in range(hours + 1)]


def expected_port_calls(folder):
    voyages = {
        (v.mmsi, v.arrival): (v.origin_id, v.distance_km)
        for v in reference_rows(folder, "port_voyages")
    }
    return {
        call[:2]: (*call[2:], *voyages.get(call[:2], (None, None)))
        for call in reference_rows(folder, "port_calls")
    }


@pytest.mark.parametrize("query", ["nightly_analytics_refresh"])
def test_refresh_report_diffs_port_calls_before_and_after_upsert(
    result, folder, tmp_path
):
    select_clause = "SELECT COLUMNS(* EXCLUDE fix_time)::VARCHAR, fix_time::VARCHAR AS base_date_time"
    reports_sql = f"(FROM position_reports LIMIT 0) UNION ALL BY NAME {select_clause} FROM ({build_definition_sql('delivery_upsert')})"
    pq.write_table(run_sql(folder, reports_sql), tmp_path / "position_reports.parquet")
    pq.write_table(run_sql(folder, "FROM ports"), tmp_path / "ports.parquet")
    before = expected_port_calls(folder)
    after = expected_port_calls(str(tmp_path))

    def get_change_type(key):
        if key in before and key in after:
            return "unchanged" if before[key][:3] == after[key][:3] else "updated"
        return "deleted" if key in before else "inserted"

    calls = sorted((before | after).items())
    assert collect_sorted(result) == [
        (*key, *values, pytest.approx(km), get_change_type(key))
        for key, (*values, km) in calls
    ]


def test_late_fixes_split_merge_and_delete_calls_after_interrupted_refresh(
    spark, tmp_path
):
    ports_df = create_small_df(
        spark,
        [(port_id, float(port_id), 0.0, 5.0) for port_id in (1, 2, 3)],
        SCHEMAS["ports"],
    )
    multi_port_fixes = [
        fix
        for day in range(-3, 4)
        for fix in make_port_call_fixes(1, 1 + day % 3, day * DAY, 4)
    ]
    initial_fixes = [
        *multi_port_fixes,
        *make_port_call_fixes(2, 1, -6 * HOUR, 2),
        *make_port_call_fixes(2, 1, 4 * HOUR, 2),
        *make_port_call_fixes(3, 2, 0, 1),
        *make_port_call_fixes(4, 3, 0, 1),
    ]
    late_fixes = [Fix(1, 2 * HOUR, 50, 0), Fix(2, 0, 1, 0), Fix(3, HOUR, 50, 0)]
    loaded_df = clean_positions(
        make_reports_df(spark, map(report, late_fixes))
    ).selectExpr("*", "1 AS delivery_id", "2 AS line_no")
    path = f"{tmp_path}/fixes"
    tables = port_tables.PortTables(spark, str(tmp_path))
    fixes_df = build_fix_table(
        clean_positions(make_reports_df(spark, map(report, initial_fixes))), path
    )
    port_tables.build_port_tables(fixes_df, ports_df, tables)

    upsert_fixes(loaded_df, path)
    changes = collect_sorted(
        port_tables.refresh_port_tables(loaded_df, path, ports_df, tables)
    )
    assert [change[:3] for change in changes] == [
        (1, at(0), "updated"),
        (1, at(3 * HOUR), "inserted"),
        (2, at(-6 * HOUR), "updated"),
        (2, at(4 * HOUR), "deleted"),
        (3, at(0), "deleted"),
    ]
    for table, build_fn in ((tables.calls, port_calls), (tables.voyages, port_voyages)):
        rebuilt_df = build_fn(fix_table(spark, path).read(), ports_df)
        assert_same_rows(table.read().select(rebuilt_df.columns), rebuilt_df)
    files_after_refresh = data_files(tmp_path)
    assert (
        port_tables.refresh_port_tables(loaded_df, path, ports_df, tables).isEmpty()
        and data_files(tmp_path) == files_after_refresh
    )
