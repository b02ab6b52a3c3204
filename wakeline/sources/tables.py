"""Parquet tables, stored as plain partitioned folders that ``spark.read.parquet`` can read."""

import json
import posixpath
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.sources import files

Partition = tuple[str, ...]

# A partition is compacted once it has this many more files than expected for its size.
MAX_SMALL_FILES = 64
SMALL_FILE_BYTES = 4 * 1024 * 1024

# Characters that Spark percent-encodes in partition folder names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with size statistics from a few local rows, such as settings or a file listing."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return (
            spark.range(1)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in struct))
            .limit(0)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. For streaming output, only committed files are read.

    Pass ``schema`` to read a table that has no data files yet.
    """
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def create_overwrite_writer(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer whose ``save`` overwrites the existing output at ``path``.

    Spark would overwrite any folder, so this raises if it contains anything but batch output with the same layout.
    """
    _check_safe_to_overwrite(rows.sparkSession, path, partition_by)
    writer = rows.write.mode("overwrite").partitionBy(list(partition_by))
    return writer.options(path=path, partitionOverwriteMode="static")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    create_overwrite_writer(rows, path, partition_by).save(format="parquet")
    return read_table(rows.sparkSession, path, rows.schema)


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table with partition-level updates.

    Overwriting a partition deletes its old files before the new ones are in place. Each change is therefore
    fully staged under ``_staged`` and logged under ``_changes`` first, so the next writer can complete it if it
    is interrupted. Like Spark's own checkpoints, this requires a file system with atomic renames.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table or recover an existing one. Raises if the folder contains unrelated data."""
        _check_safe_to_overwrite(self.spark, self.path, self.partition_by)
        files.make_folder(self.spark, self.path)
        self.recover()

    def partitions(self) -> list[Partition]:
        """Discover existing partitions from folder names, without reading any data."""
        partitions: list[Partition] = [()]
        for column in self.partition_by:
            partitions = [
                (*parent, unquote(name.removeprefix(f"{column}=")))
                for parent in partitions
                for name in files.list_child_names(self.spark, self._folder(parent))
                if name.startswith(f"{column}=")
            ]
        return partitions

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``rows``."""
        partitions_df = rows.select(
            *(col(column).cast("string") for column in self.partition_by)
        )
        return [tuple(row) for row in partitions_df.distinct().collect()]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only ``partitions`` without listing other files. Missing paths are read as empty."""
        if partitions is None:
            folders = [self.path] if self.exists() else []
        else:
            folders = [
                self._folder(partition)
                for partition in sorted(self._stored(partitions))
            ]
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(files.literal, folders))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        write_table(self._gathered(rows), self.path, self.partition_by)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` and compact any affected partitions where micro-batches have left too many small files."""
        self.recover()
        affected = self._stored(self.partitions_of(rows)) if self.exists() else ()
        to_compact = [
            partition for partition in affected if self._is_crowded(partition)
        ]
        self._gathered(rows).write.parquet(self.path, "append", list(self.partition_by))
        if to_compact:
            self.replace(self.read(to_compact), to_compact)

    def replace(
        self, rows: DataFrame, partitions: Collection[Partition], *, gather: bool = True
    ) -> None:
        """Overwrite the given partitions with ``rows``, which may be derived from this table.

        Call ``recover`` before reading the table to derive them. Disable ``gather`` to skip the rebalance
        shuffle when the rows are already clustered by partition.
        """
        if partitions:
            self._change(
                self._gathered(rows) if gather else rows, partitions, sections=[]
            )

    def rebuild(self, rows: DataFrame, section: str | None = None) -> None:
        """Replace the entire table, or one ``section`` (a value of the first partition column), with ``rows``.

        Unlike ``overwrite``, this leaves existing data intact until all rows are staged. Unlike ``replace``, it
        leaves no empty partitions. The rows should already be clustered by partition.
        """
        self.create()
        existing = {partition[0] for partition in self.partitions()}
        self._change(
            rows, [], sorted(existing if section is None else existing & {section})
        )

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite only the partitions present in ``rows`` with ``merge_fn(existing, rows)``.

        ``rows`` is evaluated twice, so it should be materialized or cheap to compute.
        """
        self.recover()
        affected = self.partitions_of(rows)
        self.replace(merge_fn(self.read(affected), rows), affected)

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete existing rows that match ``keys`` and insert ``rows``, which may be smaller or empty.

        ``keys`` must include the partition columns and cover every key in ``rows``.
        """
        if self.exists():
            self.merge(
                keys,
                lambda df, keys_df: df.join(
                    keys_df, keys_df.columns, "left_anti"
                ).unionByName(rows),
            )
        else:
            self.append(rows)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows with the same key in the same partition."""
        self.replace_keys(rows.select(*key, *self.partition_by), rows)

    def recover(self) -> None:
        """Complete any change that was fully staged before its writer was interrupted."""
        for name in files.list_child_names(self.spark, f"{self.path}/_changes"):
            change_path = f"{self.path}/_changes/{name}"
            file_names = files.list_child_names(self.spark, change_path)
            if "plan" in file_names and "done" not in file_names:
                self._apply(
                    json.loads(files.read_bytes(self.spark, f"{change_path}/plan"))
                )
                files.write_text_atomic(self.spark, f"{change_path}/done")

    def _staged(self, plan: dict) -> "PartitionedTable":
        return PartitionedTable(
            self.spark,
            f"{self.path}/_staged/{plan['folder']}",
            plan["schema"],
            self.partition_by,
        )

    def _stored(self, partitions: Collection[Partition]) -> set[Partition]:
        """Return the subset of ``partitions`` that exist, without listing the whole table."""
        return {
            partition
            for partition in partitions
            if files.exists(self.spark, self._folder(partition))
        }

    def _change(
        self, rows: DataFrame, partitions: Collection[Partition], sections: list[str]
    ) -> None:
        staging_folder = files.ManagedFolder(self.spark, f"{self.path}/_staged", "rows")
        with ExitStack() as cleanup_on_error:
            cleanup_on_error.callback(staging_folder.remove)
            rows.write.parquet(staging_folder.path, "append", list(self.partition_by))
            cleanup_on_error.pop_all()
        plan = {
            "folder": posixpath.basename(staging_folder.path),
            "schema": rows.schema.toDDL(),
            "sections": sections,
        }
        plan["emptied"] = sorted(set(partitions) - set(self._staged(plan).partitions()))
        change_folder = files.ManagedFolder(
            self.spark, f"{self.path}/_changes", "change"
        )
        files.write_text_atomic(
            self.spark, f"{change_folder.path}/plan", json.dumps(plan)
        )
        self._apply(plan)
        change_folder.remove()
        staging_folder.remove()

    def _apply(self, plan: dict) -> None:
        """Move new partitions into place and overwrite existing ones. Each step is idempotent."""
        staged = self._staged(plan)
        sections = plan.get("sections", [])
        partitions, (section_col, *subpartition_cols) = (
            staged.partitions(),
            self.partition_by,
        )
        for section in sections:
            df = staged.read(
                [partition for partition in partitions if partition[0] == section]
            ).drop(section_col)
            create_overwrite_writer(
                df, self._folder((section,)), subpartition_cols
            ).save(format="parquet")
        remaining = {
            partition for partition in partitions if partition[0] not in sections
        }
        existing = self._stored(remaining)
        for new_partition in remaining - existing:
            files.rename(
                self.spark, staged._folder(new_partition), self._folder(new_partition)
            )
        if existing:
            writer = staged.read(existing).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path, "overwrite", list(self.partition_by))
        for empty_partition in plan["emptied"]:
            staged.read([]).drop(*self.partition_by).write.parquet(
                self._folder(empty_partition), "overwrite"
            )

    def _is_crowded(self, partition: Partition) -> bool:
        file_count, size_bytes = files.get_disk_usage(
            self.spark, self._folder(partition)
        )
        return file_count >= MAX_SMALL_FILES + size_bytes // SMALL_FILE_BYTES

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small partitions produce one file each and large ones are split across tasks."""
        return rows.hint("rebalance", *self.partition_by)

    def _folder(self, partition: Partition) -> str:
        values = (
            _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            for value in partition
        )
        segments = (
            f"{name}={value}"
            for name, value in zip(self.partition_by, values, strict=False)
        )
        return "/".join([self.path, *segments])


@dataclass(frozen=True)
class MergeOnReadTable(PartitionedTable):
    """An append-only state table whose rows are merged by ``fold`` on every read and compaction.

    The result of ``fold`` must not depend on row order or duplicates.
    """

    fold: Callable[[DataFrame], DataFrame]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table or the given partitions and merge the rows with ``fold``."""
        return self.fold(super().read(partitions))


def _check_safe_to_overwrite(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    allowed_prefixes = (
        ".",
        "_",
        "part-",
        *(f"{column}=" for column in partition_by[:1]),
    )
    for name in files.list_child_names(spark, path):
        if not name.startswith(allowed_prefixes) or name == "_spark_metadata":
            raise FileExistsError(
                f"{path} holds {name}, which is not this job's to replace"
            )
