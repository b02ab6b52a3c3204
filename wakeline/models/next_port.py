"""Predict a departing vessel's next port of call.

A random forest scores each candidate: ports with traffic to or from the origin, nearby ports and the vessel's
previous port. Features include route frequency, distance and alignment with the departure course.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from wakeline.functions.geo import (
    angle_between,
    bearing,
    distance_km,
    point_from_columns,
)
from wakeline.models.forest import Forest
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.spatial import find_nearby_candidates
from wakeline.operators.port_lookup import filter_valid_ports
from wakeline.operators.tracks import UNDER_WAY_KNOTS
from wakeline.schemas import MOTION_COLUMNS, POSITION_COLUMNS
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import read_table, write_table

NEARBY_KM = 75.0

_DEPARTURE_KEYS = ("mmsi", "departure")
_FEATURES = ("outward", "inward", "is_return", "km", "off_course")
_FOREST = Forest(_FEATURES, classes=2)


def extract_departures(passages: DataFrame, fixes: DataFrame) -> DataFrame:
    """Join each passage to the position, speed and course of its last fix in port."""
    return passages.join(
        fixes.select("mmsi", col("fix_time").alias("departure"), *MOTION_COLUMNS),
        list(_DEPARTURE_KEYS),
    )


def train(leaving: DataFrame, ports: DataFrame, folder: str) -> None:
    """Train on materialized departures with known destinations, and save the candidate routes and the model."""
    port_positions = filter_valid_ports(ports).select("port_id", *POSITION_COLUMNS)
    is_near = (
        distance_km(point_from_columns("a."), point_from_columns("b.")) <= NEARBY_KM
    )
    neighbours = find_nearby_candidates(
        port_positions, port_positions, [], NEARBY_KM
    ).filter(is_near)
    port_pairs = (
        leaving.select("origin_id", "destination_id", lit(1), lit(0))
        .union(leaving.select("destination_id", "origin_id", lit(0), lit(1)))
        .union(neighbours.select("a.port_id", "b.port_id", lit(0), lit(0)))
        .toDF("origin_id", "option_id", "outward", "inward")
    )
    routes = port_pairs.groupBy("origin_id", "option_id").agg(
        *(F.sum(direction).alias(direction) for direction in ("outward", "inward"))
    )
    candidates = _build_candidate_features(
        leaving, write_table(routes, f"{folder}/routes"), ports
    )
    # Exclude each voyage from its own route count, or a route sailed only once would leak the label.
    label = (col("option_id") == col("destination_id")).cast("int")
    train_df = candidates.withColumns(
        {"label": label, "outward": col("outward") - label}
    )
    _FOREST.train(
        materialize(
            train_df.select(*_DEPARTURE_KEYS, "option_id", *_FEATURES, "label")
        ),
        folder,
    )


def predict(leaving: DataFrame, ports: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_id`` to materialized departures. With no candidates, use the lowest non-origin port id."""
    candidates = _build_candidate_features(
        leaving, read_table(leaving.sparkSession, f"{folder}/routes"), ports
    )
    best_candidate = F.min(struct(-col("estimate")[1], "km", "option_id"))["option_id"]
    predictions = (
        _FOREST.apply(candidates, folder)
        .groupBy(*_DEPARTURE_KEYS)
        .agg(best_candidate.alias("predicted_id"))
    )
    fallback_port_ids = [
        row.port_id for row in ports.select("port_id").orderBy("port_id").take(2)
    ]
    fallbacks = (
        when(col("origin_id") != port_id, lit(port_id)) for port_id in fallback_port_ids
    )
    with_predictions = leaving.join(predictions, list(_DEPARTURE_KEYS), "left")
    return with_predictions.withColumn(
        "predicted_id", coalesce("predicted_id", *fallbacks)
    )


def _build_candidate_features(
    leaving: DataFrame, routes: DataFrame, ports: DataFrame
) -> DataFrame:
    """Build one feature row per departure and candidate destination."""
    is_return = col("option_id").eqNullSafe(col("came_from_id"))
    return_trips = leaving.withColumn("option_id", col("came_from_id"))
    return_candidates = lookup_join(
        return_trips, routes, ["origin_id", "option_id"], "left"
    )
    candidates = (
        lookup_join(leaving, routes, ["origin_id"])
        .filter(~is_return)
        .unionByName(return_candidates)
    )
    destinations = ports.select(
        col("port_id").alias("option_id"), *point_from_columns().named("port_")
    )
    off_course = angle_between(
        col("cog"), bearing(point_from_columns(), point_from_columns("port_"))
    )
    return (
        lookup_join(
            candidates.filter("option_id != origin_id"), destinations, ["option_id"]
        )
        .fillna(0, ["outward", "inward"])
        .withColumns(
            {
                "is_return": is_return,
                "km": distance_km(point_from_columns(), point_from_columns("port_")),
                "off_course": when(col("sog") >= UNDER_WAY_KNOTS, off_course),
            }
        )
    )
