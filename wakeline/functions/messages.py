"""JSON handling for two formats: flat position events on the log and nested messages from the live feed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    is_variant_null,
    json_array_length,
    json_object_keys,
    lit,
    make_valid_utf8,
    regexp_count,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from wakeline.functions.logic import any_of, is_true, let
from wakeline.schemas import EVENT_FIELDS, MOTION_COLUMNS, WIRE_EVENT_SCHEMA

POSITION_REPORT = "PositionReport"

# Maps each event field to its name in the body of a feed position report.
FEED_FIELD_NAMES = {
    "mmsi": "UserID",
    "longitude": "Longitude",
    "latitude": "Latitude",
    "sog": "Sog",
    "cog": "Cog",
}

_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": "_fault"}
_VARIANT_EVENT_SCHEMA = ", ".join(
    [
        "mmsi variant",
        "base_date_time string",
        *(f"{name} variant" for name in MOTION_COLUMNS),
    ]
)
_STRING_EVENT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_FIELDS)
_FEED_BODY_SCHEMA = ", ".join(f"{name}: variant" for name in FEED_FIELD_NAMES.values())
_FEED_MESSAGE_SCHEMA = f"struct<MessageType: string, Message: struct<{POSITION_REPORT}: struct<{_FEED_BODY_SCHEMA}>>>"


def decode_payload(value: Column) -> Column:
    """Decode a record's bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def has_content(text: Column) -> Column:
    """Return whether the text contains anything other than JSON whitespace. The result is never null."""
    return is_true(btrim(text, lit(" \t\r\n")) != "")


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint, returning null unless the JSON value is a 64-bit integer."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Cast a variant to double, returning null unless the JSON value is a number."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def parse_event(text: Column) -> Column:
    """Parse the leading JSON object into the six typed event fields, returning null for blank text.

    This is the fast path. Its result is exact unless ``needs_reparse`` flags it.
    """
    return from_json(
        text, f"{WIRE_EVENT_SCHEMA}, _fault string", _CORRUPT_RECORD_OPTIONS
    )


def needs_reparse(event: Column) -> Column:
    """Return whether ``parse_event`` hit a corrupt record or may have parsed the string "Infinity" as a number."""
    has_infinity = any_of(F.abs(event[name]) == float("inf") for name in MOTION_COLUMNS)
    return is_true(event["_fault"].isNotNull() | has_infinity)


def parse_variant_event(text: Column) -> Column:
    """Parse like ``parse_event``, but keep numeric fields' JSON types as variants and flag only syntax errors."""

    def build_fallback(strings: Column, typed: Column) -> Column:
        def to_variant(name: str) -> Column:
            number = when(
                F.abs(typed[name].cast("double")) != float("inf"),
                typed[name].cast("variant"),
            )
            return coalesce(number, strings[name].cast("variant"))

        numeric_fields = {name: to_variant(name) for name in ("mmsi", *MOTION_COLUMNS)}
        return struct(
            *(
                numeric_fields.get(name, strings[name]).alias(name)
                for name in (*EVENT_FIELDS, "_fault")
            )
        )

    def apply_fallback(event: Column) -> Column:
        # Variant parsing also rejects objects with duplicate keys. Strings accept any value, so that parse decides.
        strings = from_json(
            text, f"{_STRING_EVENT_SCHEMA}, _fault string", _CORRUPT_RECORD_OPTIONS
        )
        reparsed = let(
            strings,
            lambda strings: let(
                parse_event(text), lambda typed: build_fallback(strings, typed)
            ),
        )
        return when(
            event["_fault"].isNotNull() & (regexp_count(text, lit(r"\{")) > 1), reparsed
        ).otherwise(event)

    return let(
        from_json(
            text, f"{_VARIANT_EVENT_SCHEMA}, _fault string", _CORRUPT_RECORD_OPTIONS
        ),
        apply_fallback,
    )


def cast_event_fields(variant_event: Column, unquote: bool = False) -> Column:
    """Cast a variant event to the six typed fields and add a ``malformed`` flag.

    A field of the wrong type becomes null and marks the event as malformed; the other fields are preserved. With
    ``unquote``, quoted decimal numbers are also accepted.
    """

    def cast_field(name: str) -> Column:
        text = variant_event[name].try_cast("string")
        if name == "mmsi":
            value = json_integer(variant_event[name])
            data_type = "bigint"
            pattern = r"\A-?\d+\z"
        else:
            value = when(text == "NaN", float("nan")).otherwise(
                json_number(variant_event[name])
            )
            data_type = "double"
            pattern = r"\A-?\d+(\.\d+)?\z"
        if not unquote:
            return value
        is_quoted_number = (
            schema_of_variant(variant_event[name]) == "STRING"
        ) & text.rlike(pattern)
        return when(is_quoted_number, text.try_cast(data_type)).otherwise(value)

    numeric_fields = {name: cast_field(name) for name in ("mmsi", *MOTION_COLUMNS)}
    has_type_mismatch = any_of(
        value.isNull()
        & variant_event[name].isNotNull()
        & ~is_variant_null(variant_event[name])
        for name, value in numeric_fields.items()
    )
    # The parser may return partial results after a syntax error.
    is_valid_json = variant_event["_fault"].isNull()
    return struct(
        *(
            when(is_valid_json, numeric_fields.get(name, variant_event[name])).alias(
                name
            )
            for name in EVENT_FIELDS
        ),
        (~is_valid_json | has_type_mismatch).alias("malformed"),
    )


def event_json() -> Column:
    """Serialize the six event columns as a JSON object, including null fields."""
    return to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})


def parse_feed(text: Column) -> Column:
    """Parse a feed message into a struct, returning null unless the text is exactly one JSON object."""
    # from_json tolerates trailing text and malformed values. json_array_length does not, so wrap the text in an array.
    wrapped = concat(lit("["), text, lit(",null]"))
    # Detect text that closes the wrapper array early: its length is the same regardless of what is appended.
    closes_array = text.contains("]") & is_true(
        json_array_length(concat(lit("["), text, lit("]"))) == 2
    )
    items = from_json(
        wrapped, f"array<{_FEED_MESSAGE_SCHEMA}>", {"allowSingleQuotes": "false"}
    )
    return when((json_array_length(wrapped) == 2) & ~closes_array, get(items, 0))


def feed_error(text: Column) -> Column:
    """Extract the top-level ``error`` value, of any type, as JSON text. Return null if the key is absent."""
    might_have_key = text.contains('"error"') | text.contains("\\u00")
    variant_json = to_json(try_variant_get(try_parse_json(text), "$.error", "variant"))
    error_json = coalesce(variant_json, get_json_object(text, "$.error"), lit("null"))
    return when(
        might_have_key & array_contains(json_object_keys(text), "error"), error_json
    )
