"""Numeric parsing helpers. Non-numeric text yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, regexp_replace, when

from wakeline.functions.logic import any_of

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def parse_double(text: Column) -> Column:
    """Parse a decimal number as a double, accepting padding, a sign, scientific notation, NaN and Infinity."""
    # A plain cast would also accept Java literals such as 12f or 0x1p3. Checking for their letters is much
    # cheaper than matching every value against a regex.
    is_java_literal = any_of(
        text.contains(letter) for letter in "dfxDFX"
    ) & ~text.rlike("(?i)inf")
    return when(~is_java_literal, text.try_cast("double"))


def parse_id(text: Column) -> Column:
    """Parse the integer part of a decimal number with full 64-bit precision, returning null on overflow."""
    magnitude = F.abs(text.try_cast("double"))
    from_scientific = when(magnitude < 1, 0).when(
        magnitude < 1e19, text.try_cast("decimal(38,19)").try_cast("bigint")
    )
    truncated = regexp_replace(text, r"\.\d* *\z", "").try_cast("bigint")
    integer_part = when(
        text.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z"),
        coalesce(truncated, from_scientific),
    )
    return coalesce(text.try_cast("bigint"), integer_part)


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite. Relies on Spark ordering NaN above Infinity."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null becomes ``low`` and NaN becomes ``high``."""
    return least(greatest(value, lit(low)), lit(high))
