"""Data quality reports for the raw archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    struct,
    substring,
    trim,
    when,
)

from wakeline.functions.ais import NOT_AVAILABLE, in_range, is_ship_mmsi
from wakeline.functions.archive_names import archive_partition_columns
from wakeline.functions.geo import is_valid_position, point_from_columns
from wakeline.functions.numbers import DECIMAL_PATTERN
from wakeline.functions.times import DAY, parse_time, shift_time, utc_day
from wakeline.operators.cleaning import cast_positions, parse_report_times
from wakeline.schemas import ARCHIVE_COLUMNS, POSITION_COLUMNS

GPS_ERA_DAYS = 1024 * 7
# Maximum number of days by which a file's date may follow the date of a report in it.
MAX_DAYS_LATE = 7

# Bit flag for each type in a type mask, ordered from narrowest to widest.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def quality_rules() -> dict[str, Column]:
    """Return each rule's violation condition for typed rows with a ``report_time``. A null result is not a violation."""
    return {
        "no_mmsi": col("mmsi").isNull(),
        "odd_mmsi": ~is_ship_mmsi(col("mmsi")),
        "no_position": col("longitude").isNull() | col("latitude").isNull(),
        "position_range": ~is_valid_position(point_from_columns()),
        "zero_position": (col("longitude") == 0) & (col("latitude") == 0),
        "bad_time": col("report_time").isNull(),
        "wrong_day": col("report_time").isNotNull()
        & ~col("file_path").contains(substring("base_date_time", 1, len("yyyy-MM-dd"))),
        **{f"{name}_range": ~in_range(name) for name in NOT_AVAILABLE},
    }


def score_files(raw_reports: DataFrame) -> DataFrame:
    """Count violations per file and rule, evaluating all rules in a single pass."""
    rules = quality_rules()
    return (
        cast_positions(raw_reports)
        .withColumn("report_time", parse_time(col("base_date_time")))
        .groupBy("file_path")
        .agg(
            count("*").alias("records"),
            *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
        )
        .unpivot(["file_path", "records"], list(rules), "rule_name", "violations")
        .select("file_path", "rule_name", "records", "violations")
        .withColumn("share", col("violations") / col("records"))
    )


def infer_column_types(
    raw_reports: DataFrame, columns: Sequence[str] = ARCHIVE_COLUMNS
) -> DataFrame:
    """Infer the narrowest compatible type per file and column, and flag schema drift across files."""
    narrowest_type = coalesce(
        *(
            when(col("fits").bitwiseAND(bit) > 0, name)
            for name, bit in _TYPE_BITS.items()
        ),
        lit("string"),
    )
    # Each window partition has only one row per file.
    column_window = Window.partitionBy("column_name")
    return (
        raw_reports.withColumns({name: trim(name) for name in columns})
        .groupBy("file_path")
        .agg(
            *(bit_and(_compatible_type_mask(col(name))).alias(name) for name in columns)
        )
        .unpivot("file_path", list(columns), "column_name", "fits")
        .select("file_path", "column_name", narrowest_type.alias("inferred_type"))
        .withColumn(
            "drifted",
            F.min("inferred_type").over(column_window)
            != F.max("inferred_type").over(column_window),
        )
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types compatible with a trimmed value, or null if the value is null or empty."""
    int_bit, bigint_bit, double_bit, timestamp_bit = _TYPE_BITS.values()
    integer_mask = (
        when(
            (octet_length(text) < 10) | text.try_cast("int").isNotNull(),
            int_bit | bigint_bit | double_bit,
        )
        .when(text.try_cast("bigint").isNotNull(), bigint_bit | double_bit)
        .otherwise(double_bit)
    )
    # Run the cheap checks first, so a typical value is matched against at most one regex.
    return (
        when(text.isin("NaN", "Infinity", "-Infinity"), double_bit)
        .when(text >= "A", 0)
        .when(
            text.contains(":"), parse_time(text).isNotNull().cast("int") * timestamp_bit
        )
        .when(~text.contains(".") & text.rlike(r"\A[+-]?+\d++\z"), integer_mask)
        .when(
            text != "", text.rlike(rf"\A{DECIMAL_PATTERN}\z").cast("int") * double_bit
        )
    )


def column_profile(raw_reports: DataFrame) -> DataFrame:
    """Compute exact missing and distinct counts, length bounds and the most frequent value for each string column."""
    value = when(trim("text") != "", col("text"))
    unpivoted = raw_reports.select(
        posexplode(array(*raw_reports.columns)).alias("place", "text")
    )
    placeholder_counts = raw_reports.sparkSession.range(
        len(raw_reports.columns)
    ).select(col("id").cast("int"), lit(None), lit(0))
    value_counts = (
        unpivoted.groupBy("place", value.alias("value"))
        .count()
        .union(placeholder_counts)
    )
    is_present = col("value").isNotNull()
    most_frequent = F.min(
        when(is_present, struct((-col("count")).alias("rarity"), "value"))
    )
    profile = value_counts.groupBy("place").agg(
        F.sum(when(is_present, 0).otherwise(col("count"))).alias("missing"),
        F.sum(when(is_present, col("count")).otherwise(0)).alias("present"),
        count("value").alias("distinct_values"),
        F.min(length("value")).alias("min_length"),
        F.max(length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )
    return profile.select(
        get(lit(raw_reports.columns), "place").alias("column_name"),
        *profile.columns[1:],
    )


def find_duplicate_reports(clean_reports: DataFrame) -> DataFrame:
    """Find duplicate reports per vessel and second: a ``repeat`` if their positions match, otherwise a ``conflict``."""
    return (
        parse_report_times(clean_reports)
        .groupBy("mmsi", "report_time")
        .agg(
            count("*").alias("reports"),
            count_distinct("latitude", "longitude").alias("positions"),
            count_distinct("file_path").alias("source_files"),
        )
        .filter(col("reports") > 1)
        .withColumn("kind", when(col("positions") > 1, "conflict").otherwise("repeat"))
    )


def compute_file_lateness(clean_reports: DataFrame) -> DataFrame:
    """Count reports and vessels per file and report day. ``days_late`` is the file date minus the report day."""
    return (
        parse_report_times(clean_reports)
        .groupBy("file_path", utc_day("report_time").alias("report_day"))
        .agg(
            datediff(_file_day(), "report_day").alias("days_late"),
            count("*").alias("reports"),
            count_distinct("mmsi").alias("vessels"),
        )
    )


def repair_rollovers(clean_reports: DataFrame) -> DataFrame:
    """Return reports dated whole GPS week rollover periods before their file date, with the ``repaired_time``.

    GPS stores the week number in 10 bits. A receiver that misses a rollover gets only the date wrong,
    so its positions are worth recovering.
    """
    days_early = datediff(_file_day(), utc_day("report_time"))
    rollovers = floor(days_early / GPS_ERA_DAYS)
    # Pre-filter by year: nearly all rows match their file's year and need no further checks.
    candidates = clean_reports.filter(
        ~col("file_path").contains(substring("base_date_time", 1, len("yyyy-")))
    )
    return (
        parse_report_times(candidates)
        .filter((rollovers > 0) & (days_early % GPS_ERA_DAYS <= MAX_DAYS_LATE))
        .select(
            "mmsi",
            "report_time",
            shift_time("report_time", rollovers * GPS_ERA_DAYS * DAY).alias(
                "repaired_time"
            ),
            rollovers.cast("int").alias("rollovers"),
            *POSITION_COLUMNS,
            "file_path",
        )
    )


def _file_day() -> Column:
    return archive_partition_columns(col("file_path"))["date"].try_cast("date")
