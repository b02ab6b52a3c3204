"""Distributed file copy that runs on the executors, so no file content passes through the driver."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from wakeline.sources import files
from wakeline.sources.tables import create_small_df

_TASKS_PER_CORE = 4
_CHUNK_BYTES = 1024 * 1024


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that Arrow's file systems accept."""
    return files.qualify_path(spark, path).replace("s3a:", "s3:", 1)


def copy_files(
    spark: SparkSession, source: str, target: str, paths: Sequence[str]
) -> list[str]:
    """Copy files byte for byte to the same relative paths under ``target``, and return the paths of corrupt files.

    Each copy is renamed into place only once it is complete and, for zstd files, decompresses fully. A task
    retry, an interrupted job or a truncated download therefore never corrupts a valid file.
    """
    source_uri = arrow_uri(spark, source)
    target_uri = arrow_uri(spark, target)

    def passes_integrity_check(fs: pyarrow.fs.FileSystem, path: str) -> bool:
        if not path.endswith(".zst"):
            return True
        try:
            with fs.open_input_stream(path, compression="zstd") as stream:
                while stream.read_buffer(_CHUNK_BYTES).size:
                    pass
        except OSError:
            return False
        return True

    def copy_and_verify(path: str) -> bool:
        (src_fs, src_root), (dst_fs, dst_root) = map(
            pyarrow.fs.FileSystem.from_uri, (source_uri, target_uri)
        )
        if source_uri == target_uri:
            return passes_integrity_check(dst_fs, f"{dst_root}/{path}")
        folder, name = posixpath.split(f"{dst_root}/{path}")
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}{posixpath.splitext(name)[1]}"
        dst_fs.create_dir(folder)
        pyarrow.fs.copy_files(f"{src_root}/{path}", temp_path, src_fs, dst_fs)
        if is_valid := passes_integrity_check(dst_fs, temp_path):
            dst_fs.move(temp_path, f"{folder}/{name}")
        else:
            dst_fs.delete_file(temp_path)
        return is_valid

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [not copy_and_verify(path) for path in batch["file_path"].to_pylist()]
            )

    if not paths:
        return []
    paths_df = create_small_df(spark, [(path,) for path in paths], "file_path string")
    num_tasks = min(len(paths), _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return [
        path
        for (path,) in paths_df.repartition(num_tasks)
        .mapInArrow(copy_partition, paths_df.schema)
        .collect()
    ]


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Recursively copy all files under ``source``, for example to test a change on a copy of a table."""
    copy_files(
        spark, source, target, [entry.file_path for entry in files.walk(spark, source)]
    )
