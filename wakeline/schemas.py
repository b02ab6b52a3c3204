"""Column names and schemas shared across jobs."""

ARCHIVE_COLUMNS = (
    "mmsi",
    "base_date_time",
    "longitude",
    "latitude",
    "sog",
    "cog",
    "heading",
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type",
    "status",
    "length",
    "width",
    "draft",
    "cargo",
    "transceiver",
)
POSITION_COLUMNS = ("longitude", "latitude")
MOTION_COLUMNS = (*POSITION_COLUMNS, "sog", "cog")
MEASURE_COLUMNS = (*MOTION_COLUMNS, "heading")
NUMERIC_COLUMNS = ("mmsi", *MEASURE_COLUMNS)
REQUIRED_COLUMNS = ("mmsi", *POSITION_COLUMNS)
EVENT_FIELDS = ("mmsi", "base_date_time", *MOTION_COLUMNS)
ORIGIN_COLUMNS = ("topic", "partition", "offset")
FIX_KEY = ("mmsi", "fix_time")

RAW_SCHEMA = ", ".join(f"{name} string" for name in (*ARCHIVE_COLUMNS, "file_path"))
MOTION_SCHEMA = "longitude double, latitude double, sog double, cog double"
ORIGIN_SCHEMA = "topic string, partition int, offset bigint"
WIRE_EVENT_SCHEMA = f"mmsi bigint, base_date_time string, {MOTION_SCHEMA}"
EVENT_SCHEMA = f"mmsi bigint, base_date_time timestamp, {MOTION_SCHEMA}"
LOG_SCHEMA = "offset_no bigint, partition_no int, topic string, logged_at timestamp, payload binary"
FEED_SCHEMA = "received_at timestamp, message string"
REQUEST_SCHEMA = "request_id bigint, load_year int, load_date string, if_exists string"
