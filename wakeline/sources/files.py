"""Metadata operations on the Hadoop file system that Spark is configured to use."""

import io
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file's path, relative to the listed folder, and its size."""

    file_path: str
    size_bytes: int


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_existing_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    return fs, hadoop_path


def literal(path: str) -> str:
    """Escape glob characters in a path so that readers do not expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _resolve_existing_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the file count and total size in bytes under a folder."""
    fs, hadoop_path = _resolve_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """Recursively yield all files under a folder, including empty and hidden files that Spark's readers skip."""
    fs, hadoop_path = _resolve_existing_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory():
            for entry in walk(spark, f"{folder}/{name}"):
                yield FileEntry(f"{name}/{entry.file_path}", entry.size_bytes)
        else:
            yield FileEntry(name, status.getLen())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating the target's parent folders if needed."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


class FileReader(io.RawIOBase):
    """Binary reader over a Hadoop input stream, for reading a file prefix of unknown length."""

    def __init__(self, stream: JavaObject) -> None:
        self._stream = stream

    def readable(self) -> bool:
        """Always return ``True``."""
        return True

    def readinto(self, buffer: memoryview) -> int:
        """Read until the buffer is full or EOF is reached, and return the number of bytes read."""
        chunk = self._stream.readNBytes(len(buffer))
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def close(self) -> None:
        """Close the underlying stream."""
        if not self.closed:
            self._stream.close()
        super().close()


def open_file(spark: SparkSession, path: str) -> FileReader:
    """Open a file for reading."""
    fs, hadoop_path = _resolve_existing_path(spark, path)
    return FileReader(fs.open(hadoop_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    with open_file(spark, path) as stream:
        return stream.readall()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)


class ManagedFolder:
    """A uniquely named folder owned by this run. A run only deletes folders that it created."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the folder and its contents when the application exits."""
        self._system.deleteOnExit(self._location)
