"""Predict a vessel's remaining travel time to its destination port."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, log, when

from wakeline.functions.geo import (
    KMH_PER_KNOT,
    angle_between,
    bearing,
    distance_km,
    point_from_columns,
)
from wakeline.functions.times import DAY, HOUR, seconds_between
from wakeline.models.forest import Forest
from wakeline.operators.core.joins import range_join, lookup_join
from wakeline.operators.tracks import UNDER_WAY_KNOTS
from wakeline.schemas import FIX_KEY

_FEATURES = ("remaining_km", "sog", "off_course", "hours_out", "direct_hours")
_FOREST = Forest(_FEATURES, min_leaf_rows=10)
_DEFAULT_SPEED_KNOTS = 10.0
# Stabilizes the time ratio in the last minutes before arrival.
_SMOOTHING_HOURS = 0.1


def build_voyage_samples(
    fixes: DataFrame, voyages: DataFrame, ports: DataFrame
) -> DataFrame:
    """Return the features and remaining ``actual_hours`` for each fix strictly inside a complete voyage."""
    complete_voyages = voyages.filter("complete").select(
        "mmsi", "departure", "arrival", "destination_id"
    )
    voyage_fixes = range_join(
        fixes, complete_voyages, ["mmsi"], "fix_time", ("departure", "arrival"), DAY
    )
    return with_features(
        voyage_fixes.filter("departure < fix_time AND fix_time < arrival"), ports
    ).select(
        *FIX_KEY,
        "departure",
        "arrival",
        "destination_id",
        (seconds_between("fix_time", "arrival") / HOUR).alias("actual_hours"),
        *_FEATURES,
    )


def with_features(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Add the model's features to fixes that have their voyage's ``departure`` and ``destination_id``."""
    destinations = ports.select(
        col("port_id").alias("destination_id"),
        *point_from_columns().named("port_"),
        "radius_km",
    )
    remaining_km = greatest(
        distance_km(point_from_columns(), point_from_columns("port_"))
        - col("radius_km"),
        lit(0.0),
    )
    speed_knots = when(col("sog") >= UNDER_WAY_KNOTS, col("sog")).otherwise(
        _DEFAULT_SPEED_KNOTS
    )
    return lookup_join(fixes, destinations, ["destination_id"]).withColumns(
        {
            "remaining_km": remaining_km,
            "off_course": angle_between(
                col("cog"), bearing(point_from_columns(), point_from_columns("port_"))
            ),
            "hours_out": seconds_between("departure", "fix_time") / HOUR,
            "direct_hours": remaining_km / (speed_knots * KMH_PER_KNOT),
        }
    )


def train(cases: DataFrame, folder: str) -> None:
    """Train on materialized samples to predict the log ratio of actual to direct-route travel time.

    The log scale keeps rare long waits at anchor from biasing every prediction upwards.
    """
    label = log(
        (col("actual_hours") + _SMOOTHING_HOURS)
        / (col("direct_hours") + _SMOOTHING_HOURS)
    )
    _FOREST.train(cases.select(*FIX_KEY, *_FEATURES, label.alias("label")), folder)


def predict(cases: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_hours``, falling back to the direct-route time if there was no training data."""
    hours = (col("direct_hours") + _SMOOTHING_HOURS) * exp(
        coalesce("estimate", lit(0.0))
    ) - _SMOOTHING_HOURS
    return (
        _FOREST.apply(cases, folder)
        .withColumn("predicted_hours", greatest(hours, lit(0.0)))
        .drop("estimate")
    )
