"""Tests that merge jobs rewrite only the affected partitions and are idempotent."""

from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.rows import (
    Fix,
    at,
    data_files,
    daily_file_path,
    make_reports_df,
    report,
    collect_sorted,
)
from wakeline.jobs.deliveries import (
    load_deliveries,
    load_daily_partitions,
    upsert_fixes,
)
from wakeline.jobs.fix_tables import (
    build_fix_table,
    upsert_fix_table,
    fix_table,
    merge_positions,
)
from wakeline.jobs.history import history_table
from wakeline.operators.cleaning import clean_positions
from wakeline.operators.fixes import live_fixes
from wakeline.plans.inputs import SCHEMAS, Inputs
from wakeline.sources.tables import create_small_df

DAY = 86_400
HEADER = "mmsi,base_date_time,longitude,latitude,sog,cog,heading"


def load_delivery(spark, output_dir, day, *csv_lines):
    rows = (
        (1, line_no, daily_file_path(day), text)
        for line_no, text in enumerate((HEADER, *csv_lines), 1)
    )
    return load_deliveries(
        create_small_df(spark, rows, SCHEMAS["delivery_lines"]),
        f"{output_dir}/loaded",
        f"{output_dir}/other",
    )


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # These lines are synthetic test data.
    outcomes_by_line = {
        "": "blank",
        "1,2": "bad_shape",
        '1,"2,3,4,5,6,7': "bad_shape",
        HEADER: "incomplete",
    }
    loaded_df, quarantined_df = load_delivery(
        spark, tmp_path, "2024-01-01", '1,"a ""b"", c\\",2,3,,,', *outcomes_by_line
    )
    assert collect_sorted(loaded_df.select("line_no", "base_date_time", "sog")) == [
        (2, 'a "b", c\\', None)
    ]
    assert (
        dict(collect_sorted(quarantined_df.select("line_text", "outcome")))
        == outcomes_by_line
    )


def test_reloading_a_day_preserves_other_partitions(spark, tmp_path):
    table_path = tmp_path / "history"
    load_daily_partitions(
        load_delivery(spark, tmp_path, "2023-12-31", "1,,2,3,,,")[0], str(table_path)
    )
    first_day_files = data_files(table_path)
    loaded_df, _ = load_delivery(
        spark, tmp_path, "2024-01-01", "2,,2,3,,,", "2,,2,3,,,"
    )
    actions = [
        load_daily_partitions(loaded_df, str(table_path), "replace").first().action
        for _ in range(2)
    ]
    assert actions == ["added", "replaced"]
    assert collect_sorted(
        history_table(spark, str(table_path)).read().select("mmsi")
    ) == [(1,), (2,), (2,)]
    assert first_day_files.items() < data_files(table_path).items()


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    table_path = tmp_path / "fixes"
    build_fix_table(
        clean_positions(
            make_reports_df(spark, (report(Fix(1, s, 2, 3)) for s in (0, DAY)))
        ),
        str(table_path),
    )
    unchanged_files = data_files(table_path / "fix_day=2024-01-01")
    lines = (
        f"1,{at(0)},2,3,10,90,",
        f"1,{at(DAY)},9,9,9,9,9",
        f"1,{at(DAY)},2,4,,,",
        f"1,{at(2 * DAY)},2,5,1,,",
    )
    loaded_df, _ = load_delivery(spark, tmp_path, "2024-01-03", *lines)

    assert collect_sorted(upsert_fixes(loaded_df, str(table_path))) == [
        (1, at(DAY), "updated"),
        (1, at(2 * DAY), "inserted"),
    ]
    assert collect_sorted(
        fix_table(spark, str(table_path)).read().select("latitude", "sog")
    ) == [(3, 10), (4, None), (5, 1)]
    files_after_upsert = data_files(table_path)
    assert unchanged_files.items() < files_after_upsert.items()
    assert (
        upsert_fixes(loaded_df, str(table_path)).isEmpty()
        and data_files(table_path) == files_after_upsert
    )


def test_incremental_upserts_match_full_build(spark, odd, tmp_path):
    inputs = Inputs(spark, odd)
    for negative_hash in (True, False, True):
        upserted_df = upsert_fix_table(
            inputs.clean().filter((F.hash("latitude") < 0) == negative_hash),
            f"{tmp_path}/fixes",
        )
    assert_same_rows(upserted_df, inputs.fixes())


def test_history_and_live_merge_is_order_independent(spark, odd, tmp_path):
    inputs = Inputs(spark, odd)
    sources = {"history": inputs.fixes(), "live": live_fixes(inputs.valid_events())}
    expected_df = merge_positions(spark, f"{tmp_path}/both", **sources)
    for order in (["history", "live", "history"], ["live", "history", "live"]):
        for source in order:
            merged_df = merge_positions(
                spark, f"{tmp_path}/{order[0]}", **{source: sources[source]}
            )
        assert_same_rows(merged_df, expected_df)
