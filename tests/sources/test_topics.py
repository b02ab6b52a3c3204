"""Tests for topics. The Kafka connector is mocked, so only its options and schemas are checked."""

from unittest.mock import MagicMock

import pytest

from tests.support.rows import collect_sorted
from wakeline.sources.tables import create_small_df
from wakeline.sources.topics import FolderTopic, KafkaTopic


def values(spark, start, end):
    return spark.range(start, end, numPartitions=3).selectExpr("string(id) AS value")


def test_folder_topic_assigns_contiguous_offsets_and_publishes_idempotently(
    spark, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    for token, bounds in [
        ("a/1:", (0, 10)),
        ("nothing", (0, 0)),
        ("a-2", (10, 17)),
        ("a/1:", (0, 10)),
    ]:
        topic.publish(values(spark, *bounds), token)
    records = collect_sorted(topic.read(spark))
    assert sorted(int(row.value) for row in records) == list(range(17))
    assert sorted((row.offset, row.partition) for row in records) == [
        divmod(n, 3) for n in range(17)
    ]
    assert {row.topic for row in records} == {"ais-events"}


def test_invalid_starting_offset_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="earliest or latest"):
        FolderTopic(str(tmp_path)).read_stream(spark, "newest", str(tmp_path))


def test_kafka_schema_matches_folder_topic_schema(spark, tmp_path):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    session = MagicMock()
    session.readStream.load.return_value = create_small_df(spark, [], kafka_schema)
    records = KafkaTopic("broker:9092", records_per_batch=500).read_stream(
        session, "latest", str(tmp_path)
    )
    assert records.dtypes == FolderTopic(str(tmp_path)).read(spark).dtypes
    options = {
        "format": "kafka",
        "subscribe": "ais-events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 500,
    }
    assert session.readStream.load.call_args.kwargs.items() >= options.items()


def test_kafka_publish_writes_values_without_key(spark):
    mock_df = MagicMock()
    KafkaTopic("broker:9092", "positions").publish(mock_df, "first")
    assert values(spark, 0, 1).select(*mock_df.select.call_args.args).dtypes == [
        ("value", "binary")
    ]
    options = mock_df.select.return_value.write.save.call_args.kwargs
    assert options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "positions",
    }


def test_reading_missing_topic_raises_and_creates_nothing(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/mistyped")
    with pytest.raises(FileNotFoundError, match="mistyped"):
        topic.read(spark)
    with pytest.raises(FileNotFoundError, match="mistyped"):
        topic.read_stream(spark, "earliest", str(tmp_path))
    assert not list(tmp_path.iterdir())
