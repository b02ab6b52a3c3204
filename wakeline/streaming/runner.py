"""Helpers to start streaming queries and supervise a job's queries as a group."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import (
    FIRST_COMPLETED,
    FIRST_EXCEPTION,
    ThreadPoolExecutor,
    wait,
)
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.sources.scratch import scratch_scope

# Keyword arguments for DataStreamWriter.trigger; None runs micro-batches back to back.
Trigger = Mapping[str, object] | None

AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def append_stream(
    df: DataFrame, path: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once, using the file sink's commit log."""
    return _start_query(
        df.writeStream.format("parquet").option("path", path), checkpoint, trigger
    )


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``handler``, which must be idempotent as the last batch may be replayed."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(batch, batch_id)

    return _start_query(
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        trigger,
    )


def drain(*queries: StreamingQuery) -> None:
    """Wait for all queries to finish. Stop them all if one fails or the job is interrupted."""
    _await_queries(queries, FIRST_EXCEPTION)


def supervise(*queries: StreamingQuery) -> None:
    """Wait until any query terminates or the job is interrupted, then stop them all. Re-raise any query failure."""
    _await_queries(queries, FIRST_COMPLETED)


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use ``count`` state store partitions for queries started in this context.

    Intended for state that stays small regardless of input size.
    """
    conf_key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _start_query(
    writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def _await_queries(queries: tuple[StreamingQuery, ...], return_when: str) -> None:
    # Wait in worker threads, because interrupting a call into the JVM breaks its connection.
    with ThreadPoolExecutor(len(queries)) as pool:
        try:
            done, _ = wait(
                [pool.submit(query.awaitTermination) for query in queries],
                return_when=return_when,
            )
        finally:
            for query in queries:
                query.stop()
    for future in done:
        future.result()
