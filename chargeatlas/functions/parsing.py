"""Lenient string parsers that return null for invalid values instead of failing the job.

Spark's built-in casts ignore tabs and accept non-ASCII digits, so each parser first validates against a pattern.
This also avoids the exceptions that ``try_cast`` raises internally on malformed values.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Converter = Callable[[Column], Column]

_MANTISSA_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?+[0-9]++)?+"
# Casting to decimal expands the exponent, so only short exponents are cast. Longer ones mean zero or overflow.
BOUNDED_EXPONENT_NUMBER_PATTERN = (
    rf"\A *+{_MANTISSA_PATTERN}(?:[eE][+-]?+0*[0-9]{{1,4}})?+ *+\z"
)
ZERO_OR_UNDERFLOW_PATTERN = rf"\A *+(?:{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5,}}+|[+-]?+(?:0++\.?+0*+|\.0++)[eE][+-]?+[0-9]++) *+\z"
_PADDED_NUMBER_PATTERN = rf"\A *+{NUMBER_PATTERN} *+\z"
_DAY_MONTH_YEAR_PATTERN = r"\A *([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) *\z"

# Accepted boolean strings (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a string as a decimal, rounding half away from zero. Return null on overflow."""
    decimal_type = f"decimal({precision},{scale})"
    zero_fallback = F.when(
        text.rlike(ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(decimal_type)
    )
    return F.coalesce(
        F.when(
            text.rlike(BOUNDED_EXPONENT_NUMBER_PATTERN), text.try_cast(decimal_type)
        ),
        zero_fallback,
    )


def to_coordinate(text: Column) -> Column:
    """Parse a coordinate in degrees to six decimal places (about 10 cm)."""
    return to_decimal(text, 10, 6)


def to_whole_number(text: Column) -> Column:
    """Parse a string as a 64-bit integer, rounding half away from zero: ``007`` and ``7.4`` both give 7."""
    long_value = text.try_cast("long")
    starts_with_digit = (text >= "0") & (text < chr(ord("9") + 1))
    # Fast path: nearly all values are plain digits, which need neither regex matching nor decimal arithmetic.
    is_plain_integer = (
        starts_with_digit & ~text.contains(".") & (long_value.cast("string") == text)
    )
    return F.when(is_plain_integer, long_value).otherwise(
        to_decimal(text, 19, 0).try_cast("long")
    )


def to_double(text: Column) -> Column:
    """Parse a string as a finite double."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_PADDED_NUMBER_PATTERN) & (F.abs(number) < math.inf), number
    )


def to_boolean(text: Column) -> Column:
    """Parse a string as a boolean using ``TRUE_VALUES`` and ``FALSE_VALUES``."""
    normalised = F.lower(F.trim(text))
    return F.when(normalised.isin(*TRUE_VALUES), True).when(
        normalised.isin(*FALSE_VALUES), False
    )


def to_day_first_date(text: Column) -> Column:
    """Parse a ``d/M/yyyy`` date, with or without leading zeros."""
    return F.when(
        text.rlike(_DAY_MONTH_YEAR_PATTERN),
        F.regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1").try_cast("date"),
    )
