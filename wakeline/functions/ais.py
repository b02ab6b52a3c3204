"""Column expressions for validating and decoding AIS report fields."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, nullif, substring, trim, upper, when

# Sentinel values for "not available". Valid values lie in [0, sentinel).
NOT_AVAILABLE = {"sog": 102.3, "cog": 360.0, "heading": 360.0}

# AIS ship type codes by vessel class.
CLASS_CODES = {
    "fishing": (30,),
    "tug": (31, 32, 52),
    "pleasure": (36, 37),
    "passenger": range(60, 70),
    "cargo": range(70, 80),
    "tanker": range(80, 90),
}
UNKNOWN_CLASS = "unknown"

# Check digit weights for the first six digits of an IMO number.
IMO_WEIGHTS = (7, 6, 5, 4, 3, 2)


def in_range(col_name: str) -> Column:
    """Return whether the ``sog``, ``cog`` or ``heading`` column is within its valid range."""
    return (col(col_name) >= 0) & (col(col_name) < NOT_AVAILABLE[col_name])


def null_if_unavailable(col_name: str) -> Column:
    """Return the ``sog``, ``cog`` or ``heading`` column with out-of-range values set to null."""
    return when(in_range(col_name), col(col_name)).alias(col_name)


def is_ship_mmsi(mmsi: Column) -> Column:
    """Return whether the MMSI is in the range assigned to ships, as opposed to stations, buoys and defaults."""
    return mmsi.between(200_000_000, 799_999_999)


def known_text(text: Column) -> Column:
    """Trim and upper-case a reported name or call sign, returning null if it is blank."""
    return nullif(upper(trim(text)), lit(""))


def known_number(text: Column) -> Column:
    """Parse a reported code or dimension of one to four digits. Other input and 0 (unknown) become null."""
    return nullif(when(text.rlike(r"\A *\d{1,4} *\z"), text.try_cast("int")), lit(0))


def vessel_class(vessel_type: Column) -> Column:
    """Map an AIS ship type code to its vessel class."""
    class_expr = when(vessel_type.isNull(), UNKNOWN_CLASS)
    for label, codes in CLASS_CODES.items():
        class_expr = class_expr.when(vessel_type.isin(*codes), label)
    return class_expr.otherwise("other")


def imo_status(imo: Column) -> Column:
    """Classify a trimmed, upper-cased IMO number as ``absent``, ``bad_format``, ``bad_check`` or ``valid``."""
    *digits, check_digit = (
        substring(imo, pos, 1).try_cast("int") for pos in range(4, 11)
    )
    weighted_sum = sum(
        digit * weight for digit, weight in zip(digits, IMO_WEIGHTS, strict=True)
    )
    return (
        when(imo.isin("", "IMO0000000"), "absent")
        .when(~imo.rlike(r"\AIMO\d{7}\z"), "bad_format")
        .when(weighted_sum % 10 != check_digit, "bad_check")
        .otherwise("valid")
    )


def course_sector(cog: Column) -> Column:
    """Bucket a course into a 45-degree compass sector, numbered 0 to 7."""
    return floor(cog / 45).cast("int")
