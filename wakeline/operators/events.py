"""Decode log records and route each to either the accepted or the rejected output, in batch or streaming queries.

In ``lenient`` mode only empty records are rejected, and values that cannot be decoded become null.
In ``strict`` mode only complete, well-formed events are accepted, and each rejection includes a reason.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    from_json,
    lit,
    regexp_replace,
    when,
)

from wakeline.functions.logic import any_of
from wakeline.functions.messages import (
    event_json,
    has_content,
    needs_reparse,
    parse_event,
    parse_variant_event,
    decode_payload,
    cast_event_fields,
)
from wakeline.functions.times import processing_time, format_time, parse_time
from wakeline.operators.core.columns import with_columns_once
from wakeline.schemas import (
    EVENT_FIELDS,
    MOTION_COLUMNS,
    ORIGIN_COLUMNS,
    REQUIRED_COLUMNS,
)

Mode = Literal["strict", "lenient"]

REJECT_REASONS = (
    "empty_payload",
    "malformed_json",
    "missing_required",
    "bad_timestamp",
)

_ISO_TIME_PATTERN = r"\A(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.\d+)?Z?\z"


def decode_events(records: DataFrame) -> DataFrame:
    """Decode ``value`` into its text ``raw_value``, the six event fields and the first validation error as ``reason``.

    Well-formed records are parsed once. Only potentially malformed ones are reparsed to determine their field types.
    """
    raw_value = col("raw_value")
    typed_event = col("_quick")
    variant_event = col("_loose")
    parsed = (
        records.withColumn("raw_value", decode_payload(col("value")))
        .withColumn("_quick", parse_event(raw_value))
        .withColumn(
            "_loose", when(needs_reparse(typed_event), parse_variant_event(raw_value))
        )
    )
    well_formed_event = typed_event.dropFields("_fault").withField(
        "malformed", lit(False)
    )
    event = when(variant_event.isNotNull(), cast_event_fields(variant_event)).otherwise(
        well_formed_event
    )
    return _validate_events(parsed, event).drop("value", "_quick", "_loose")


def is_accepted(mode: Mode = "strict") -> Column:
    """Return a non-null predicate that is true for accepted decoded records.

    Lenient mode checks only the raw text, so querying its rejects does not parse any accepted records.
    """
    if mode not in ("strict", "lenient"):
        raise ValueError(f"The mode must be strict or lenient, not {mode!r}")
    return col("reason").isNull() if mode == "strict" else has_content(col("raw_value"))


def accepted_events(
    decoded: DataFrame, mode: Mode = "strict", now: Column | None = None
) -> DataFrame:
    """Return the accepted events with their origin columns and ``processed_at``."""
    return decoded.filter(is_accepted(mode)).select(
        *EVENT_FIELDS, *ORIGIN_COLUMNS, processing_time(now).alias("processed_at")
    )


def rejected_events(
    decoded: DataFrame, mode: Mode = "strict", now: Column | None = None
) -> DataFrame:
    """Return the rejected records with their raw text, origin, ``rejected_at`` and, in strict mode, ``reason``."""
    reason_columns = ["reason"] if mode == "strict" else []
    return decoded.filter(~is_accepted(mode)).select(
        "raw_value",
        *ORIGIN_COLUMNS,
        processing_time(now).alias("rejected_at"),
        *reason_columns,
    )


def valid_events(records: DataFrame) -> DataFrame:
    """Return the events that pass strict validation, with their origin columns and ``logged_at``."""
    return (
        decode_events(records)
        .filter(is_accepted())
        .select(*EVENT_FIELDS, *ORIGIN_COLUMNS, "logged_at")
    )


def recover_events(quarantined: DataFrame) -> DataFrame:
    """Repair three common producer errors in quarantined records and return those that become valid.

    Handles ``MMSI`` instead of ``mmsi``, quoted numbers and ISO timestamps. The original ``reason`` is preserved.
    """
    raw_value = col("raw_value")
    variant_event = col("_loose")
    repaired = variant_event.withField(
        "mmsi",
        coalesce(variant_event["mmsi"], from_json(raw_value, "MMSI variant")["MMSI"]),
    )
    repaired = repaired.withField(
        "base_date_time",
        regexp_replace(variant_event["base_date_time"], _ISO_TIME_PATTERN, "$1 $2"),
    )
    parsed = quarantined.withColumnRenamed("reason", "_why").withColumn(
        "_loose", parse_variant_event(raw_value)
    )
    validated = _validate_events(
        parsed.withColumn("_loose", repaired),
        cast_event_fields(variant_event, unquote=True),
    )
    return validated.filter(is_accepted()).select(
        *EVENT_FIELDS, *ORIGIN_COLUMNS, col("_why").alias("reason")
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a UTF-8 JSON ``value``. Expects ``base_date_time`` to be a string."""
    return events.select(event_json().cast("binary").alias("value"))


def fixes_to_events(fixes: DataFrame) -> DataFrame:
    """Convert stored fixes to the published event schema."""
    return fixes.select(
        "mmsi", format_time("fix_time").alias("base_date_time"), *MOTION_COLUMNS
    )


def parse_published_events(records: DataFrame) -> DataFrame:
    """Parse well-formed records as a consumer would, returning the six wire-format fields and the text as ``value``."""
    payloads = records.select(decode_payload(col("value")).alias("value"))
    parsed = with_columns_once(payloads, {"event": parse_event(col("value"))})
    return parsed.select(*(f"event.{name}" for name in EVENT_FIELDS), "value")


def register_view(accepted: DataFrame, name: str = "ais") -> None:
    """Register the accepted events as a temporary view for ``spark.sql``."""
    accepted.createOrReplaceTempView(name)


def get_latest_events(accepted: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently processed events.

    Events in a micro-batch share one timestamp, so the origin columns break ties.
    """
    sort_order = (desc("processed_at"), asc("topic"), asc("partition"), desc("offset"))
    return (
        accepted.select(*EVENT_FIELDS, *ORIGIN_COLUMNS, "processed_at")
        .orderBy(*sort_order)
        .limit(n)
    )


def _validate_events(df: DataFrame, typed_event: Column) -> DataFrame:
    """Add the fields of ``typed_event``, parse its timestamp and set ``reason`` to the first validation error."""
    event = col("_event")
    event_time = col("base_date_time")
    df = df.withColumn("_event", typed_event).withColumn(
        "base_date_time", parse_time(event["base_date_time"])
    )
    is_incomplete = any_of(event[name].isNull() for name in REQUIRED_COLUMNS)
    reject_conditions = (
        event.isNull(),
        event["malformed"],
        is_incomplete,
        event_time.isNull(),
    )
    reason = coalesce(
        *(
            when(condition, name)
            for condition, name in zip(reject_conditions, REJECT_REASONS, strict=True)
        )
    )
    fields = {name: event[name] for name in EVENT_FIELDS} | {
        "base_date_time": event_time,
        "reason": reason,
    }
    return with_columns_once(df, fields).drop("_event")
