"""End-to-end tests for the CLI."""

import shutil

import pytest

from tests.support.rows import (
    BASE_TIME,
    Fix,
    daily_file_path,
    message,
    payload,
    collect_sorted,
    write_lines,
)
from wakeline.cli import main

HEADER = "mmsi,base_date_time,longitude,latitude,sog,cog,heading,vessel_name"
DAY = "2024-01-01"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp folder, checks the exit code and returns the output."""

    def run_command(command, *extra_args, status=0):
        assert (
            main([*command.replace("@", f"{tmp_path}/").split(), *extra_args]) == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_batch_load_export_and_streaming_backfill(spark, odd, tmp_path, run):
    lines = (
        f"211000001,{DAY} 00:0{minute}:00,0.50{minute},0.5,9,90,90,Gull"
        for minute in range(3)
    )
    write_lines(tmp_path / "in" / daily_file_path(DAY), HEADER, *lines, ",,,,,,,")
    load_command = "load-days --source @in --archive @archive --history @history"
    period_args = f"--first-day {DAY} --last-day"
    assert "loaded" in run(load_command)
    assert "refused" in run(f"{load_command} --date {DAY} --if-exists refuse", status=1)
    assert "missing" in run(
        f"audit-archive --archive @archive {period_args} 2024-01-02", status=1
    )
    assert "does not exist" in run(
        "process-history --source @nowhere --history @history", status=1
    )
    assert "|4|3|1|" in run(
        "process-history --source @archive --history @history"
    ).replace(" ", "")

    run(f"build-fixes --history @history --fixes @fixes --date {DAY}")
    run(
        f"extract --fixes @fixes --subscriptions {odd}/subscription_boxes.parquet {period_args} {DAY} --target @extracts"
    )
    run("export-lines --fixes @fixes --target @lines")
    assert list(tmp_path.glob("extracts/subscriber=007/*.csv")) and list(
        tmp_path.glob("lines/*/*.txt")
    )

    run("build-vessels --history @history --vessels @vessels")
    run("backfill --fixes @fixes --log @log --name first")
    for job in ("ingest", "enrich --vessels @vessels", "live --view sessions"):
        run(f"{job} --log @log --root @lake --starting earliest --catch-up")
    assert run("inspect --root @lake").count("211000001") == 3
    assert "|3" in run("inspect --root @lake --sql", "SELECT count(*) FROM ais")
    assert DAY in run("compact --root @lake --target @compacted")
    run(
        "merge-positions --fixes @fixes --live-fixes @lake/live_fixes --target @unified"
    )
    assert [
        row.source for row in spark.read.parquet(f"{tmp_path}/unified").collect()
    ] == ["both"] * 3
    assert spark.read.parquet(f"{tmp_path}/lake/enriched").first().vessel_name == "GULL"


def test_publishes_ingests_and_matches_feed(spark, odd, tmp_path, run):
    feed_args = f"--feed {odd}/feed_messages.parquet --log @log --root @lake --catch-up"
    run(f"publish-feed {feed_args} --box -1 1 -1 1")
    run("ingest --log @log --root @lake --starting earliest --catch-up")
    run("recover --root @lake --catch-up")
    run(f"match-feed {feed_args} --starting earliest")
    assert "true" in run(
        "inspect --root @lake --sql", "SELECT max(abs(latitude)) <= 1 FROM ais"
    )
    assert (
        not spark.read.parquet(f"{tmp_path}/lake/feed_matches")
        .filter("matches > 0")
        .isEmpty()
    )


def test_ingests_text_lines_in_small_batches(spark, tmp_path, run):
    write_lines(tmp_path / "capture" / "a.json", message(Fix(1, 0, 2, 3)), "{}")
    write_lines(tmp_path / "event.json", payload(Fix(2, 0, 2, 3)).decode())
    assert "does not exist" in run(
        "publish-feed --feed @nowhere --log @log --root @lake --catch-up", status=1
    )
    run("publish-feed --feed @capture --lines --log @log --root @lake --catch-up")
    run("publish-events --events @event.json --log @log --name typed")
    run("ingest --log @log --root @lake --starting earliest --catch-up --batch-size 1")
    feed_event, manual_event = collect_sorted(
        spark.read.parquet(f"{tmp_path}/lake/accepted")
    )
    assert (feed_event.mmsi, manual_event.mmsi, manual_event.base_date_time) == (
        1,
        2,
        BASE_TIME,
    )
    assert (
        0 <= (feed_event.processed_at - feed_event.base_date_time).total_seconds() < 600
    )
    assert feed_event.processed_at < manual_event.processed_at


def test_loads_deliveries_into_history_and_fix_tables(odd, run):
    assert "bad_shape" in run(
        f"load-deliveries --lines {odd}/delivery_lines.parquet --loaded @good --quarantine @bad"
    )
    assert "added" in run("reload-days --loaded @good --history @history")
    assert "inserted" in run("upsert-fixes --loaded @good --fixes @fixes")
    assert "clean_records" in run(
        f"rebuild-year --lines {odd}/delivery_lines.parquet --history @history --year 2024"
    )
    for command in ("build-port-tables", "refresh-port-tables --loaded @good"):
        run(f"{command} --fixes @fixes --ports {odd}/ports.parquet --root @ports")
    assert "speed_kmh" in run("query track_legs --data @nowhere --fixes @fixes")


def test_query_train_and_score_commands(spark, odd, tmp_path, run):
    shutil.copytree(odd, tmp_path / "data")
    assert "ALL" in run("query history_cleaning_report --data @data")
    for step in ("train", "score"):
        run(
            f"{step} movement_anomaly_scores --data @data --model @model --split 2024-01-05 --output @{step}"
        )
    assert (
        spark.read.parquet(f"{tmp_path}/train").count()
        == spark.read.parquet(f"{tmp_path}/score").count()
        > 0
    )
