"""Type casting and cleaning of raw archive rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from wakeline.functions.logic import all_of
from wakeline.functions.numbers import parse_double, parse_id
from wakeline.functions.times import parse_time
from wakeline.operators.core.columns import with_columns_once
from wakeline.schemas import MEASURE_COLUMNS, NUMERIC_COLUMNS, REQUIRED_COLUMNS

ALL = "ALL"


def cast_positions(raw_df: DataFrame) -> DataFrame:
    """Cast ``mmsi`` to an integer and the five measures to doubles; other columns pass through."""
    if missing := [name for name in NUMERIC_COLUMNS if name not in raw_df.columns]:
        raise ValueError(f"The positions have no column {', '.join(missing)}")
    cast_exprs = {
        name: parse_double(col(name).cast("string")) for name in MEASURE_COLUMNS
    }
    cast_exprs["mmsi"] = parse_id(col("mmsi").cast("string"))
    required_exprs = {name: cast_exprs.pop(name) for name in REQUIRED_COLUMNS}
    return with_columns_once(raw_df, required_exprs).withColumns(cast_exprs)


def is_complete(required_cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Check that all required columns of a typed row are non-null. Unlike ``dropna``, this accepts NaN."""
    return all_of(col(name).isNotNull() for name in required_cols)


def drop_incomplete(
    typed_df: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any required column (by default, the MMSI and position)."""
    return typed_df.filter(is_complete(required_cols))


def clean_positions(raw_df: DataFrame) -> DataFrame:
    """Cast raw rows and drop incomplete ones. Duplicates and outliers are kept for the quality checks."""
    return drop_incomplete(cast_positions(raw_df))


def parse_report_times(clean_df: DataFrame) -> DataFrame:
    """Parse ``base_date_time`` into ``report_time`` and drop the rows that fail to parse."""
    parsed_df = with_columns_once(
        clean_df, {"report_time": parse_time(col("base_date_time"))}
    )
    return parsed_df.filter(col("report_time").isNotNull())


def build_cleaning_report(raw_df: DataFrame) -> DataFrame:
    """Count input, clean and removed records per file, with a totals row labelled ``ALL``."""
    typed_df = cast_positions(raw_df)
    file_counts = typed_df.groupBy("file_path").agg(
        count("*").alias("input_records"),
        count_if(is_complete()).alias("clean_records"),
        count_if(~is_complete()).alias("removed_records"),
    )
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in file_counts.columns[1:]
    )
    return file_counts.unionByName(
        file_counts.agg(lit(ALL).alias("file_path"), *totals)
    )
