"""Detect fishing activity from vessel movement, including for vessels that do not declare it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from wakeline.functions.geo import angle_between
from wakeline.models.forest import Forest
from wakeline.operators.tracks import speed_kmh, with_legs
from wakeline.schemas import FIX_KEY

_FEATURES = (
    "sog",
    "sog_before",
    "sog_after",
    "turn_before",
    "turn_after",
    "speed_kmh",
    "progress_kmh",
)
_FOREST = Forest(_FEATURES, classes=2, depth=6)


def build_movement_features(fixes: DataFrame) -> DataFrame:
    """Compute speed and turn features from adjacent fixes. Fishing tracks are slow and winding, with low net speed."""
    return with_legs(fixes, ["sog", "cog"]).select(
        *FIX_KEY,
        "sog",
        col("previous.sog").alias("sog_before"),
        col("next.sog").alias("sog_after"),
        angle_between(col("previous.cog"), col("cog")).alias("turn_before"),
        angle_between(col("cog"), col("next.cog")).alias("turn_after"),
        "speed_kmh",
        speed_kmh(col("previous"), col("next")).alias("progress_kmh"),
    )


def train(features: DataFrame, folder: str) -> None:
    """Train on materialized features with ``declared`` as the label, using balanced class weights."""
    labelled = features.filter(col("declared").isNotNull()).withColumn(
        "label", col("declared").cast("int")
    )
    positive_count, total_count = labelled.agg(count_if("declared"), count("*")).first()
    weight = when(
        col("declared"), max(total_count - positive_count, 1) / max(positive_count, 1)
    ).otherwise(1.0)
    _FOREST.train(labelled.withColumn("weight", weight), folder)


def predict(features: DataFrame, folder: str) -> DataFrame:
    """Add the ``probability`` that the vessel is fishing, defaulting to 0.5 if there was no training data."""
    probability = coalesce(col("estimate")[1], lit(0.5))
    return (
        _FOREST.apply(features, folder)
        .withColumn("probability", probability)
        .drop("estimate")
    )
