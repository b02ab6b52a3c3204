"""Track geometry for mapping and storage: track simplification and GeoJSON export."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    regexp_replace,
    sort_array,
    struct,
    substr,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wakeline.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    interpolate,
    point_from_columns,
)
from wakeline.functions.times import DAY, seconds_between
from wakeline.kernels import thinning
from wakeline.operators.core.joins import range_join, lookup_join
from wakeline.operators.tracks import with_segments
from wakeline.schemas import FIX_KEY, POSITION_COLUMNS
from wakeline.sources.scratch import materialize

TOLERANCE_KM = 0.1
FIXES_PER_TASK = 1_000_000

_SEGMENT_KEY = ["mmsi", "segment_no"]


def simplify_tracks(
    fixes: DataFrame,
    tolerance_km: float = TOLERANCE_KM,
    fixes_per_task: int = FIXES_PER_TASK,
) -> DataFrame:
    """Simplify tracks so that every dropped fix can be interpolated by time to within ``tolerance_km``.

    Each segment is recursively split at the fix with the largest error until the tolerance is met. Segments
    too large for one task are first split with distributed aggregations until their spans fit, so the result
    does not depend on ``fixes_per_task``.
    """
    points = materialize(
        with_segments(fixes).select(*FIX_KEY, "segment_no", *POSITION_COLUMNS)
    )
    oversized = materialize(
        points.groupBy(*_SEGMENT_KEY).count().where(col("count") > fixes_per_task)
    )
    simplified = _simplify_spans(
        lookup_join(points, oversized, _SEGMENT_KEY, "left_anti"),
        col("segment_no"),
        tolerance_km,
    )
    if oversized.isEmpty():
        return simplified
    oversized_points = materialize(
        lookup_join(points, oversized, _SEGMENT_KEY, "left_semi")
    )
    spans = _split_oversized_spans(oversized_points, tolerance_km, fixes_per_task)
    is_endpoint = col("fix_time").isin(col("first.fix_time"), col("last.fix_time"))
    candidates = _join_to_spans(oversized_points, spans).where(
        col("coarse") | is_endpoint
    )
    return simplified.unionByName(
        _simplify_spans(
            candidates, unix_seconds("first.fix_time"), tolerance_km
        ).distinct()
    )


def _simplify_spans(
    points: DataFrame, span_id: Column, tolerance_km: float
) -> DataFrame:
    """Simplify the points grouped by vessel and ``span_id``, processing each group in a single task."""
    group_keys = ["mmsi", "span"]
    tolerance_rad = tolerance_km / EARTH_RADIUS_KM

    def simplify_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, group_starts in thinning.align_batches_to_groups(
            batches, group_keys
        ):
            epoch_seconds, longitude, latitude = (
                batch[name].to_numpy() for name in ("second", *POSITION_COLUMNS)
            )
            yield batch[
                thinning.keep_mask(
                    epoch_seconds, longitude, latitude, group_starts, tolerance_rad
                )
            ]

    kernel_input = points.select(
        *_SEGMENT_KEY,
        span_id.alias("span"),
        unix_seconds("fix_time").alias("second"),
        *POSITION_COLUMNS,
    )
    simplified = (
        kernel_input.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, "second")
        .mapInPandas(simplify_partition, kernel_input.schema)
    )
    return simplified.withColumn("fix_time", timestamp_seconds("second")).select(
        *FIX_KEY, "segment_no", *POSITION_COLUMNS
    )


def _split_oversized_spans(
    points: DataFrame, tolerance_km: float, fixes_per_task: int
) -> DataFrame:
    """Split segments into spans that either meet the tolerance or fit in one task.

    Each span runs from its ``first`` to its ``last`` fix. ``coarse`` flags spans that still exceed the tolerance.
    """
    fix = struct("fix_time", *POSITION_COLUMNS)
    time_fraction = seconds_between("first.fix_time", "fix_time") / seconds_between(
        "first.fix_time", "last.fix_time"
    )
    error_km = distance_km(
        point_from_columns(),
        interpolate(
            point_from_columns("first."), point_from_columns("last."), time_fraction
        ),
    )
    split_spans = expr(
        "array(struct(first, worst AS last), struct(worst AS first, last))"
    )
    subspans = inline(
        when(col("open"), split_spans).otherwise(array(struct("first", "last")))
    )
    spans = points.groupBy(*_SEGMENT_KEY).agg(
        F.min(fix).alias("first"), F.max(fix).alias("last")
    )
    spans = spans.selectExpr("mmsi", "first", "last", "true AS coarse", "true AS open")
    while not spans.where("open").isEmpty():
        span_stats = (
            _join_to_spans(points, spans.where("open"))
            .groupBy("mmsi", "first", "last")
            .agg(
                max_by(fix, struct(error_km, -unix_seconds("fix_time"))).alias("worst"),
                (F.max(error_km) > tolerance_km).alias("coarse"),
                (
                    (F.max(error_km) > tolerance_km) & (count("*") > fixes_per_task)
                ).alias("open"),
            )
        )
        spans = materialize(
            spans.where("NOT open").unionByName(
                span_stats.select("mmsi", subspans, "coarse", "open")
            )
        )
    return spans


def _join_to_spans(points: DataFrame, spans: DataFrame) -> DataFrame:
    return range_join(
        points, spans, ["mmsi"], "fix_time", ("first.fix_time", "last.fix_time"), DAY
    )


def tracks_to_geojson(fixes: DataFrame) -> DataFrame:
    """Convert each segment with at least two fixes to a GeoJSON MultiLineString, split at the antimeridian.

    Points are sorted and concatenated per day first, so the per-segment aggregation only collects serialised text.
    """
    is_line_start = coalesce(
        F.abs(col("longitude") - col("previous.longitude")) > 180, lit(True)
    )
    coordinates = concat_ws(
        ",", *(col(axis).cast("string") for axis in POSITION_COLUMNS)
    )
    json_fragment = concat(
        when(is_line_start, "],[[").otherwise(",["), coordinates, lit("]")
    )
    segment_days = (
        with_segments(fixes)
        .groupBy("mmsi", "fix_day", "segment_no")
        .agg(
            F.min("fix_time").alias("start_time"),
            F.max("fix_time").alias("end_time"),
            count("*").alias("fixes"),
            count_if(is_line_start).alias("line_count"),
            _concat_ordered("fix_time", json_fragment).alias("text"),
        )
    )
    segments = segment_days.groupBy("mmsi", "segment_no").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("fixes").alias("fixes"),
        F.sum("line_count").alias("line_count"),
        _concat_ordered("fix_day", col("text")).alias("text"),
    )
    lines = concat(substr("text", lit(len("],") + 1)), lit("]"))
    # GeoJSON requires at least two positions per line, so duplicate the position in single-point lines.
    lines = regexp_replace(lines, r"\[(\[[^\[\]]*+\])\]", "[$1,$1]")
    geometry = concat(
        lit('{"type":"MultiLineString","coordinates":['), lines, lit("]}")
    )
    return (
        segments.where(col("fixes") > 1).withColumn("geometry", geometry).drop("text")
    )


def _concat_ordered(order_by: str, text: Column) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_by, text.alias("text"))))["text"], ""
    )
