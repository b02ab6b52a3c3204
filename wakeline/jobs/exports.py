"""Exports for consumers outside the data lake: CSV extracts for subscribers and GeoJSON for mapping tools."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    struct,
    to_json,
    url_decode,
    url_encode,
)

from wakeline.functions.times import format_time, parse_time, utc_day
from wakeline.operators.boxes import route_to_subscribers
from wakeline.operators.shapes import tracks_to_geojson
from wakeline.schemas import FIX_KEY, MEASURE_COLUMNS, MOTION_SCHEMA
from wakeline.sources.tables import create_overwrite_writer

_LINE_TIME_COLUMNS = ("start_time", "end_time")
_LINE_PROPERTIES_SCHEMA = "mmsi bigint, segment_no bigint, start_time string, end_time string, fixes bigint, line_count bigint"


def export_extracts(
    fixes_df: DataFrame,
    subscriptions_df: DataFrame,
    first_day: datetime.date,
    last_day: datetime.date,
    target: str,
) -> None:
    """Export the date range's fixes in each subscriber's bounding boxes as CSV, partitioned by URL-encoded name."""
    routed_df = route_to_subscribers(
        fixes_df.filter(col("fix_day").between(first_day, last_day)), subscriptions_df
    )
    output_df = routed_df.select(
        url_encode("subscriber").alias("subscriber"),
        "mmsi",
        format_time("fix_time").alias("fix_time"),
        *MEASURE_COLUMNS,
    )
    create_overwrite_writer(
        output_df.hint("rebalance", "subscriber"), target, ["subscriber"]
    ).save(format="csv", header=True)


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read the fixes written by ``export_extracts``, with the decoded subscriber name."""
    schema = f"mmsi bigint, fix_time string, {MOTION_SCHEMA}, heading double, subscriber string"
    df = spark.read.csv(path, schema, header=True).withColumn(
        "fix_time", parse_time(col("fix_time"))
    )
    return df.select(
        coalesce(url_decode("subscriber"), lit("")).alias("subscriber"),
        *FIX_KEY,
        *MEASURE_COLUMNS,
    )


def export_track_lines(fixes_df: DataFrame, target: str) -> None:
    """Export newline-delimited GeoJSON with one feature per continuous track, partitioned by ``start_day``."""
    tracks_df = tracks_to_geojson(fixes_df)
    properties = struct(
        *(
            format_time(name).alias(name) if name in _LINE_TIME_COLUMNS else name
            for name in tracks_df.drop("geometry").columns
        )
    )
    feature = format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}',
        to_json(properties),
        "geometry",
    )
    output_df = tracks_df.select(
        feature.alias("value"), utc_day("start_time").alias("start_day")
    )
    create_overwrite_writer(
        output_df.hint("rebalance", "start_day"), target, ["start_day"]
    ).save(format="text")


def read_track_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the features written by ``export_track_lines`` as property columns plus the geometry as JSON text."""
    features_df = spark.read.json(
        path, f"properties struct<{_LINE_PROPERTIES_SCHEMA}>, geometry string"
    )
    return features_df.select("properties.*", "geometry").withColumns(
        {c: parse_time(col(c)) for c in _LINE_TIME_COLUMNS}
    )
