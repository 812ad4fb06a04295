"""Exact decimal division.

Spark rounds a decimal quotient to a scale derived from the operand types, which can be as low as six.
These helpers use integer division instead, so each result is rounded exactly once, to the requested scale.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def power_of_ten(exponent: int) -> Column:
    return F.lit(Decimal(10) ** exponent)


def to_unscaled_integer(amount: Column, scale: int) -> Column:
    """Convert a decimal with the given ``scale`` to its unscaled integer value."""
    return (amount * power_of_ten(scale)).cast(INTEGER_DECIMAL_TYPE)


def product(*factors: Column) -> Column:
    """Multiply integers, returning null on overflow."""
    return reduce(F.try_multiply, factors)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating towards zero. Return null if the divisor is zero."""
    return F.try_divide(dividend - F.try_mod(dividend, divisor), divisor).cast(
        INTEGER_DECIMAL_TYPE
    )


def divide_half_up(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide integers, rounding half up to ``scale`` decimal places. Return null if the divisor is zero."""
    unscaled_quotient = integer_divide(
        F.try_multiply(dividend, power_of_ten(scale + 1)), divisor
    )
    return F.round(
        unscaled_quotient.try_cast(f"decimal({36 - scale},0)")
        * power_of_ten(-scale - 1),
        scale,
    )


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return ``dividend / divisor`` as a double, or null if the divisor is zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
