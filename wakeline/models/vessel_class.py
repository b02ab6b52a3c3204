"""Classify vessels by their movement, to impute missing vessel types and cross-check declared ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    bround,
    coalesce,
    col,
    count,
    get,
    lit,
    pmod,
    stddev_pop,
    when,
)

from wakeline.functions.ais import CLASS_CODES, UNKNOWN_CLASS
from wakeline.functions.geo import angle_between
from wakeline.functions.times import HOUR, time_bucket
from wakeline.models.forest import Forest
from wakeline.operators.tracks import STILL_KNOTS, UNDER_WAY_KNOTS, with_legs

CLASSES = (*CLASS_CODES, "other")
MIN_FIXES = 20

_FEATURES = (
    "sailing_sog",
    "sailing_sog_spread",
    "top_sog",
    "still_share",
    "slow_share",
    "turning",
    "report_interval",
    "heading_share",
    "departure_rate",
    "daytime_share",
)
_FOREST = Forest(_FEATURES, classes=len(CLASSES), trees=48, depth=7, min_leaf_rows=1)


def build_vessel_features(fixes: DataFrame) -> DataFrame:
    """Aggregate movement features per vessel with at least ``MIN_FIXES`` fixes. Declared attributes are not used."""
    sog = col("sog")
    is_sailing = col("sog") >= UNDER_WAY_KNOTS
    local_hour = pmod(time_bucket("fix_time", HOUR) + col("longitude") / 15, 24)

    def fraction_where(condition: Column) -> Column:
        return avg(condition.cast("int"))

    feature_exprs = {
        "sailing_sog": avg(when(is_sailing, sog)),
        "sailing_sog_spread": stddev_pop(when(is_sailing, sog)),
        "top_sog": F.max(sog),
        "still_share": fraction_where(sog < STILL_KNOTS),
        "slow_share": fraction_where(when(is_sailing, sog < 5)),
        "turning": avg(
            when(
                is_sailing & col("plausible"),
                angle_between(col("cog"), col("previous.cog")),
            )
        ),
        "report_interval": avg(when(is_sailing & col("plausible"), col("seconds"))),
        "heading_share": fraction_where(col("heading").isNotNull()),
        "departure_rate": fraction_where(
            is_sailing & (col("previous.sog") < UNDER_WAY_KNOTS)
        ),
        "daytime_share": fraction_where(when(is_sailing, local_hour.between(6, 18))),
    }
    # Round so that floating-point summation order cannot affect tree splits.
    aggregates = (bround(feature_exprs[name], 6).alias(name) for name in _FEATURES)
    vessels = (
        with_legs(fixes, ["sog", "cog"])
        .groupBy("mmsi")
        .agg(count("*").alias("fixes"), *aggregates)
    )
    return vessels.filter(col("fixes") >= MIN_FIXES).drop("fixes")


def train(vessels: DataFrame, folder: str) -> None:
    """Train on materialized features with ``vessel_class`` as the label, excluding vessels of unknown class."""
    label = array_position(lit(list(CLASSES)), col("vessel_class")) - 1
    _FOREST.train(
        vessels.filter(label >= 0).select("mmsi", *_FEATURES, label.alias("label")),
        folder,
    )


def predict(vessels: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_class`` to vessel features. It is ``unknown`` only if there was no training data."""
    class_index = array_position("estimate", array_max("estimate")).cast("int") - 1
    predicted_class = coalesce(get(lit(list(CLASSES)), class_index), lit(UNKNOWN_CLASS))
    return (
        _FOREST.apply(vessels, folder)
        .withColumn("predicted_class", predicted_class)
        .drop("estimate")
    )
