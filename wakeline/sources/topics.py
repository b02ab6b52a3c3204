"""Message topics backed by Kafka or by a folder of Parquet files that emulates it.

Both are read as *records* with the columns ``value``, ``topic``, ``partition``, ``offset`` and ``logged_at``.
"""

import json
import posixpath
import re
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    from_json,
    lit,
    try_element_at,
)

from wakeline.schemas import FEED_SCHEMA, LOG_SCHEMA, ORIGIN_COLUMNS
from wakeline.sources import files
from wakeline.sources.scratch import scratch_path
from wakeline.sources.tables import create_small_df

DEFAULT_TOPIC = "ais-events"

StartingOffsets = Literal["earliest", "latest"]


class Topic(Protocol):
    """Interface for publishing and consuming events."""

    def read_stream(
        self,
        spark: SparkSession,
        starting_offsets: StartingOffsets,
        checkpoint_dir: str,
    ) -> DataFrame:
        """Read records as a stream. ``starting_offsets`` only applies to the first run using ``checkpoint_dir``."""

    def publish(self, df: DataFrame, token: str) -> None:
        """Publish one unkeyed record per ``value``. ``token`` is an idempotency key, stable across retries."""


def _validate_starting_offsets(starting_offsets: str) -> None:
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError(
            f"The starting position must be earliest or latest, not {starting_offsets!r}"
        )


def _read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None,
    file_format: str = "parquet",
) -> DataFrame:
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    parent, name = posixpath.split(files.literal(path.rstrip("/")))
    return reader.load(posixpath.join(parent, "{" + name.replace(",", "\\,") + "}"))


def read_feed_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    *,
    lines: bool = False,
) -> DataFrame:
    """Stream captured feed messages (``received_at``, ``message``) from a Parquet file or folder.

    With ``lines``, read text files with one message per line and set ``received_at`` to the processing time.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    if not lines:
        return _read_file_stream(spark, path, FEED_SCHEMA, files_per_batch)
    messages_df = _read_file_stream(
        spark, path, "message string", files_per_batch, "text"
    )
    return messages_df.select(current_timestamp().alias("received_at"), "message")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, whose sink provides at-least-once delivery."""

    servers: str
    name: str = DEFAULT_TOPIC
    records_per_batch: int | None = None

    def read_stream(
        self,
        spark: SparkSession,
        starting_offsets: StartingOffsets,
        checkpoint_dir: str,
    ) -> DataFrame:
        """Read records as a stream, split into enough offset ranges to use every core."""
        _validate_starting_offsets(starting_offsets)
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = self.records_per_batch
        records_df = spark.readStream.load(format="kafka", **options)
        return records_df.select(
            "value", *ORIGIN_COLUMNS, col("timestamp").alias("logged_at")
        )

    def publish(self, df: DataFrame, token: str) -> None:
        """Publish one unkeyed record per ``value``."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        df.select(col("value").cast("binary")).write.save(format="kafka", **options)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed log: either a dump of broker records or a folder appended to by one publisher at a time."""

    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = 3
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published records. Only ``publish`` creates the log, so a mistyped path raises an error."""
        self._check_exists(spark)
        reader = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True)
        return self._records(reader.parquet(files.literal(self.path)))

    def read_stream(
        self,
        spark: SparkSession,
        starting_offsets: StartingOffsets,
        checkpoint_dir: str,
    ) -> DataFrame:
        """Read records as a stream.

        The first run saves its initial offsets in ``checkpoint_dir``, so they are consistent across all of
        a job's queries and across restarts.
        """
        _validate_starting_offsets(starting_offsets)
        self._check_exists(spark)
        topic_partition = concat_ws("/", "topic", "partition")
        offsets_path = f"{checkpoint_dir}/start.json"
        if not files.exists(spark, offsets_path):
            max_offsets = (
                self.read(spark).groupBy(topic_partition).max("offset").collect()
                if starting_offsets == "latest"
                else []
            )
            files.write_text_atomic(spark, offsets_path, json.dumps(dict(max_offsets)))
        offsets = from_json(
            lit(files.read_bytes(spark, offsets_path).decode()), "map<string, bigint>"
        )
        records_df = self._records(
            _read_file_stream(spark, self.path, LOG_SCHEMA, self.files_per_batch)
        )
        return records_df.filter(
            coalesce(
                col("offset") > try_element_at(offsets, topic_partition), lit(True)
            )
        )

    def publish(self, df: DataFrame, token: str) -> None:
        """Publish values round-robin across partitions, exactly once per ``token``.

        Each batch is committed atomically as a folder named ``segment-<cumulative record count>-<token>``.
        """
        spark, token = df.sparkSession, re.sub(
            r"[^\w.-]", lambda match: f"~{ord(match[0]):x}~", token
        )
        files.make_folder(spark, self.path)
        names = files.list_child_names(spark, self.path)
        segments = [name.split("-", 2) for name in names if name.startswith("segment-")]
        if any(committed_token == token for _, _, committed_token in segments):
            return
        spool = files.ManagedFolder(spark, scratch_path(spark, "topic"), "values")
        df.select(col("value").cast("binary").alias("payload")).write.parquet(
            spool.path, "append"
        )
        start = max((int(end) for _, end, _ in segments), default=0)
        numbered_df, end = _number_rows(
            spark.read.schema("payload binary").parquet(spool.path), start
        )
        if end > start:
            staging_folder = files.ManagedFolder(spark, self.path, "_draft")
            numbered_df.select(
                call_function("div", "row_no", lit(self.partitions)).alias("offset_no"),
                (col("row_no") % self.partitions).cast("int").alias("partition_no"),
                lit(self.name).alias("topic"),
                current_timestamp().alias("logged_at"),
                "payload",
            ).write.parquet(staging_folder.path, "append")
            files.rename(
                spark, staging_folder.path, f"{self.path}/segment-{end:020d}-{token}"
            )
        spool.remove()

    def _check_exists(self, spark: SparkSession) -> None:
        if not files.exists(spark, self.path):
            raise FileNotFoundError(f"{self.path} does not exist")

    @staticmethod
    def _records(log_df: DataFrame) -> DataFrame:
        renamed_df = log_df.withColumnsRenamed(
            {"payload": "value", "partition_no": "partition", "offset_no": "offset"}
        )
        return renamed_df.select("value", *ORIGIN_COLUMNS, "logged_at")


def _number_rows(df: DataFrame, start: int) -> tuple[DataFrame, int]:
    """Add consecutive row numbers to a Parquet scan without shuffling its rows. Also returns the next number."""
    row_counts = sorted(df.groupBy("_metadata.file_name").count().collect())
    *offsets, end = accumulate((count for _, count in row_counts), initial=start)
    names = (name for name, _ in row_counts)
    offsets_df = create_small_df(
        df.sparkSession, zip(names, offsets), "file_name string, first bigint"
    )
    indexed_df = df.select("*", "_metadata.file_name", "_metadata.row_index").join(
        offsets_df, "file_name"
    )
    return (
        indexed_df.select(
            *df.columns, (col("first") + col("row_index")).alias("row_no")
        ),
        end,
    )
