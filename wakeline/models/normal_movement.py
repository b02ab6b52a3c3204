"""Score movement anomalies against the distribution of course and speed in each grid cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    least,
    lit,
    log,
    map_from_entries,
    struct,
    try_element_at,
)

from wakeline.functions.ais import course_sector
from wakeline.functions.geo import map_cell, point_from_columns
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.core.spatial import MAP_CELL_COLUMNS
from wakeline.operators.tracks import is_under_way
from wakeline.sources.tables import read_table, write_table

CELLS_PER_DEGREE = 8
NUM_SPEED_BANDS = 4
BAND_KNOTS = 6
NUM_PATTERNS = 8 * NUM_SPEED_BANDS

_MODEL_SCHEMA = "cell_x int, cell_y int, cell_fixes bigint, by_pattern map<int, bigint>"


def train(fixes: DataFrame, folder: str) -> None:
    """Save each cell's count of under-way fixes, in total and by course and speed pattern."""
    counts = _with_movement_pattern(fixes).groupBy(*MAP_CELL_COLUMNS, "pattern").count()
    by_pattern = map_from_entries(collect_list(struct("pattern", "count"))).alias(
        "by_pattern"
    )
    write_table(
        counts.groupBy(*MAP_CELL_COLUMNS).agg(
            F.sum("count").alias("cell_fixes"), by_pattern
        ),
        folder,
    )


def score(fixes: DataFrame, folder: str) -> DataFrame:
    """Return under-way fixes with the model's counts and ``score``, the pattern's negative log-likelihood in nats."""
    model = read_table(fixes.sparkSession, folder, _MODEL_SCHEMA)
    with_counts = lookup_join(
        _with_movement_pattern(fixes), model, MAP_CELL_COLUMNS, "left"
    ).select(
        *fixes.columns,
        coalesce("cell_fixes", lit(0)).alias("cell_fixes"),
        coalesce(try_element_at("by_pattern", "pattern"), lit(0)).alias(
            "pattern_fixes"
        ),
    )
    return with_counts.withColumn(
        "score", log((col("cell_fixes") + NUM_PATTERNS) / (col("pattern_fixes") + 1))
    )


def _with_movement_pattern(fixes: DataFrame) -> DataFrame:
    speed_band = least(floor(col("sog") / BAND_KNOTS), lit(NUM_SPEED_BANDS - 1)).cast(
        "int"
    )
    pattern = course_sector(col("cog")) * NUM_SPEED_BANDS + speed_band
    return fixes.filter(is_under_way()).select(
        "*", *map_cell(point_from_columns(), CELLS_PER_DEGREE), pattern.alias("pattern")
    )
