"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.files import ManagedFolder

_run_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path, cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_scope.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in long-running streams."""
    folder = ManagedFolder(spark, _get_run_folder(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block. Use for results that are written or collected.

    Otherwise shuffle files accumulate on executor disks until garbage collection runs on the driver.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, True)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage as Parquet and reading it back.

    Unlike caching, this truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the
    copy is columnar and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        folder = ManagedFolder(spark, shared_folder, "wakeline")
        folder.remove_on_exit()
        _run_folders[run_key] = folder.path
    return _run_folders[run_key]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )
