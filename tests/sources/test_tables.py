"""Tests for table writes, recovery from interrupted writes, and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support.rows import data_files, collect_sorted
from wakeline.sources import files, scratch, tables
from wakeline.sources.tables import PartitionedTable, create_small_df
from wakeline.sources.transfer import copy_folder

SCHEMA = "id int, value string, part string"
ROWS = [(1, "old", "a"), (2, "old", "a"), (3, "old", "b/=*")]


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/table", SCHEMA, ("part",))
    table.overwrite(create_small_df(spark, ROWS, SCHEMA))
    return table


@pytest.mark.parametrize("stranger", ["raw", "day=2024-01-01", "_spark_metadata"])
def test_directory_with_unrelated_content_is_not_overwritten(spark, tmp_path, stranger):
    (tmp_path / stranger).mkdir()
    with pytest.raises(FileExistsError, match=stranger):
        tables.write_table(
            create_small_df(spark, ROWS, SCHEMA), str(tmp_path), ["part"]
        )
    assert (tmp_path / stranger).exists()


def test_missing_tables_and_partitions_read_as_empty(spark, table, tmp_path):
    assert (
        PartitionedTable(spark, f"{tmp_path}/absent", SCHEMA, ("part",))
        .read()
        .isEmpty()
    )
    assert collect_sorted(table.read([("b/=*",), ("absent",)])) == ROWS[2:]


def test_upsert_preserves_other_partitions_and_removes_staged_files(spark, table):
    files_before = data_files(Path(table.path) / "part=a")
    rows = [(3, "new", "b/=*"), (4, "new", "c")]
    table.upsert(create_small_df(spark, rows, SCHEMA), ["id"])
    assert collect_sorted(spark.read.parquet(table.path)) == ROWS[:2] + rows
    assert data_files(Path(table.path) / "part=a") == files_before
    assert not data_files(Path(table.path) / "_staged")


def test_append_compacts_small_files(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SMALL_FILES", 3)
    rows = [(row_id, "new", "a") for row_id in range(4, 8)]
    file_counts = []
    for row in rows:
        table.append(create_small_df(spark, [row], SCHEMA))
        file_counts.append(len(data_files(Path(table.path) / "part=a")))
    assert file_counts == [2, 3, 1, 2] and collect_sorted(table.read()) == ROWS + rows


def test_replace_can_empty_a_partition(table):
    table.replace(table.read().filter("id = 1"), table.partitions())
    assert collect_sorted(table.read()) == ROWS[:1]


def test_failure_during_staging_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.replace(
            table.read().filter(assert_true(col("id") < 3).isNull()), table.partitions()
        )
    table.recover()
    assert collect_sorted(table.read()) == ROWS


def test_next_writer_completes_interrupted_commit_exactly_once(
    spark, table, monkeypatch
):
    def fail_after_deleting_old_files(*_):
        for path in data_files(Path(table.path) / "part=a"):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_apply", fail_after_deleting_old_files)
        table.upsert(
            create_small_df(spark, [(1, "new", "a"), (4, "new", "c")], SCHEMA), ["id"]
        )
    for row in [(1, "newer", "a"), (5, "new", "d")]:
        table.upsert(create_small_df(spark, [row], SCHEMA), ["id"])
    assert collect_sorted(table.read()) == [
        (1, "newer", "a"),
        *ROWS[1:],
        (4, "new", "c"),
        (5, "new", "d"),
    ]


def test_copied_table_matches_source(spark, table, tmp_path):
    copy_folder(spark, table.path, f"{tmp_path}/a copy")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/a copy")) == ROWS


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        assert scratch.scratch_path(spark, "work").startswith(checkpoint_dir)
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "work")
