"""Parse delivered CSV files, supplied as numbered lines, using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    map_from_entries,
    map_keys,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    transform_values,
    when,
)

from wakeline.functions.archive_names import encode_column_name
from wakeline.functions.logic import all_of
from wakeline.operators.cleaning import cast_positions, is_complete
from wakeline.operators.core.columns import with_columns_once
from wakeline.operators.core.joins import lookup_join
from wakeline.operators.fixes import deduplicate_per_second, get_valid_positions
from wakeline.schemas import ARCHIVE_COLUMNS, MEASURE_COLUMNS, NUMERIC_COLUMNS

LOADED = "loaded"
LINEAGE_COLUMNS = ("delivery_id", "line_no", "file_path")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_line(line: Column) -> Column:
    """Split a CSV line into fields. Return null if a quote is unclosed or closes mid-field."""
    quoted_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")),
        lambda field: when(
            field.startswith('"'),
            replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"')),
        ).otherwise(field),
    )
    is_well_formed = line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Parse each non-header line, returning its ``outcome``, ``line_text`` and, if loaded, its typed fields.

    For loaded lines, ``extras`` maps unrecognised header columns to their raw values, or to null if empty.
    Lines are parsed within their partitions; only the column indices are looked up per delivery.
    """
    header = col("names")
    indexed_columns = transform(
        header, lambda name, index: struct(name.alias("name"), index.alias("place"))
    )
    extra_columns = F.filter(
        indexed_columns, lambda column: ~column["name"].isin("", *ARCHIVE_COLUMNS)
    )
    header_layouts = (
        with_columns_once(
            lines.filter(col("line_no") == 1), {"names": split_line(col("line_text"))}
        )
        .filter(all_of(array_contains(header, name) for name in NUMERIC_COLUMNS))
        .filter(size(array_distinct(header)) == size(header))
        .select(
            "delivery_id",
            size(header).alias("field_count"),
            array(
                *(
                    (array_position(header, name) - 1).cast("int")
                    for name in ARCHIVE_COLUMNS
                )
            ).alias("places"),
            map_from_entries(extra_columns).alias("extra_places"),
        )
    )
    data_lines = lookup_join(
        lines.filter(col("line_no") != 1), header_layouts, ["delivery_id"], "left"
    )
    split_lines = with_columns_once(
        data_lines, {"fields": split_line(col("line_text"))}
    )
    raw_fields = {
        name: nullif(get("fields", get("places", index)), lit(""))
        for index, name in enumerate(ARCHIVE_COLUMNS)
    }
    outcome = (
        when(col("places").isNull(), "bad_header")
        .when(col("line_text") == "", "blank")
        .when(~array_size("fields").eqNullSafe(col("field_count")), "bad_shape")
        .when(~is_complete(), "incomplete")
        .otherwise(LOADED)
    )
    extras = transform_values(
        "extra_places", lambda _, index: nullif(get("fields", index), lit(""))
    )
    validated = cast_positions(split_lines.withColumns(raw_fields)).withColumns(
        {"outcome": outcome, "extras": extras}
    )
    fields = (
        when(col("outcome") == LOADED, col(name)).alias(name)
        for name in (*ARCHIVE_COLUMNS, "extras")
    )
    return validated.select(*LINEAGE_COLUMNS, "outcome", *fields, "line_text")


def get_loaded_lines(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed position rows with their lineage columns."""
    return parsed.filter(col("outcome") == LOADED).drop("outcome", "line_text")


def with_extra_columns(loaded: DataFrame) -> DataFrame:
    """Flatten the ``extras`` map into one column per distinct key, matching the history table's format."""
    extra_names = sorted(
        name
        for (name,) in loaded.select(explode(map_keys("extras"))).distinct().collect()
    )
    extra_columns = (
        col("extras")[lit(name)].alias(encode_column_name(name)) for name in extra_names
    )
    return loaded.select(*loaded.drop("extras").columns, *extra_columns)


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their lineage columns, outcome and raw text."""
    return parsed.filter(col("outcome") != LOADED).select(
        *LINEAGE_COLUMNS, "outcome", "line_text"
    )


def deduplicate_delivered_fixes(loaded: DataFrame) -> DataFrame:
    """Deduplicate loaded lines to one fix per vessel and second, keeping the latest by delivery and line number."""
    return deduplicate_per_second(
        get_valid_positions(loaded),
        F.max(struct("delivery_id", "line_no", *MEASURE_COLUMNS)),
        MEASURE_COLUMNS,
    )
