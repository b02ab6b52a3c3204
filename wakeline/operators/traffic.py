"""Traffic statistics by map cell, day and vessel class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hypot,
    inline,
    least,
    lit,
    percentile_approx,
    radians,
    sin,
    struct,
    try_divide,
    when,
)

from wakeline.functions.ais import course_sector
from wakeline.functions.geo import map_cell, point_from_columns
from wakeline.functions.times import HOUR
from wakeline.operators.cleaning import ALL
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.spatial import MAP_CELL_COLUMNS
from wakeline.operators.tracks import STILL_KNOTS, is_under_way, with_plausible_legs

# Powers of two, so that coarser cells can be derived exactly from the finest resolution.
RESOLUTIONS = (1, 8, 64)
FLOW_CELLS_PER_DEGREE = 8
SECTORS = 8
# 2^13 registers use at most 8 KiB and give a standard error of 1.2%.
SKETCH_BITS = 13
# Limits the relative rank error to 1 / 2000.
QUANTILE_ACCURACY = 2000


def build_density_grid(fixes: DataFrame) -> DataFrame:
    """Aggregate fix counts, distinct vessels and vessel hours per cell at each resolution.

    The duration of each plausible leg is split equally between its endpoints.
    """
    max_resolution = max(RESOLUTIONS)
    endpoints = array(
        struct(*map_cell(point_from_columns(), max_resolution), lit(1).alias("fixes")),
        struct(
            *map_cell(point_from_columns("previous."), max_resolution),
            lit(0).alias("fixes")
        ),
    )
    vessel_cells = (
        with_plausible_legs(fixes)
        .select("mmsi", "seconds", inline(endpoints))
        .filter("fixes > 0 OR seconds > 0")
        .groupBy("mmsi", *MAP_CELL_COLUMNS)
        .agg(F.sum("fixes").alias("fixes"), F.sum("seconds").alias("seconds"))
    )
    scaled_cell_columns = (
        floor(col(axis) * col("resolution") / max_resolution).cast("int").alias(axis)
        for axis in MAP_CELL_COLUMNS
    )
    return (
        vessel_cells.withColumn("resolution", explode(lit(list(RESOLUTIONS))))
        .groupBy("resolution", *scaled_cell_columns)
        .agg(
            F.sum("fixes").alias("fixes"),
            count_distinct("mmsi").alias("vessels"),
            (F.sum("seconds") / (2 * HOUR)).alias("vessel_hours"),
        )
    )


def build_flow_field(fixes: DataFrame) -> DataFrame:
    """Compute each cell's course histogram, dominant sector and ``steadiness`` (mean resultant length)."""
    course_rad = radians("cog")
    course_stats = (
        fixes.filter(is_under_way())
        .withColumn("sector", course_sector(col("cog")))
        .groupBy(*map_cell(point_from_columns(), FLOW_CELLS_PER_DEGREE))
        .agg(
            count("*").alias("fixes"),
            avg("sog").alias("mean_sog"),
            array(
                *(count_if(col("sector") == sector) for sector in range(SECTORS))
            ).alias("sector_fixes"),
            hypot(avg(sin(course_rad)), avg(cos(course_rad))).alias("resultant"),
        )
    )
    return course_stats.withColumns(
        {
            "main_sector": (
                array_position("sector_fixes", array_max("sector_fixes")) - 1
            ).cast("int"),
            "steadiness": when(col("resultant") < 1e-6, 0.0).otherwise(
                least("resultant", lit(1.0))
            ),
        }
    ).drop("resultant")


def aggregate_fleet_mix(fixes: DataFrame, registry: DataFrame) -> DataFrame:
    """Build a traffic cube over day, vessel class and size band, labelling subtotals with ``ALL``."""
    dimensions = ("fix_day", "vessel_class", "size_band")
    length = col("length")
    size_band = (
        when(length < 25, "small")
        .when(length < 100, "medium")
        .when(length >= 100, "large")
    )
    vessels = registry.select(
        "mmsi", "vessel_class", size_band.otherwise("unknown").alias("size_band")
    )
    vessel_days = fixes.groupBy("mmsi", "fix_day").agg(
        count("*").alias("fixes"),
        F.sum("sog").alias("sog_sum"),
        count("sog").alias("sog_count"),
    )
    return (
        vessel_days.withColumn("fix_day", col("fix_day").cast("string"))
        .join(vessels, "mmsi")
        .cube(*dimensions)
        .agg(
            F.sum("fixes").alias("fixes"),
            count_distinct("mmsi").alias("vessels"),
            try_divide(F.sum("sog_sum"), F.sum("sog_count")).alias("mean_sog"),
        )
        .fillna(ALL, list(dimensions))
    )


def estimate_speed_quantiles(fixes: DataFrame, registry: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 speeds of moving vessels per vessel class and five-degree cell."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    moving_fixes = fixes.filter(col("sog") >= STILL_KNOTS).select(
        "mmsi", "sog", *map_cell(point_from_columns(), degrees=5)
    )
    estimates = percentile_approx("sog", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        lookup_join(moving_fixes, registry.select("mmsi", "vessel_class"), ["mmsi"])
        .groupBy("vessel_class", *MAP_CELL_COLUMNS)
        .agg(
            count("*").alias("fixes"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles))
        )
    )


def build_vessel_sketches(fixes: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the vessels per one-degree cell and day."""
    return fixes.groupBy(*map_cell(point_from_columns()), "fix_day").agg(
        hll_sketch_agg("mmsi", SKETCH_BITS).alias("sketch")
    )


def estimate_vessels(
    sketches: DataFrame, group_by: Sequence[str] = MAP_CELL_COLUMNS
) -> DataFrame:
    """Merge sketches to estimate distinct ``vessels`` per group. Filter the input first to select a period or area."""
    return sketches.groupBy(*group_by).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("vessels")
    )
