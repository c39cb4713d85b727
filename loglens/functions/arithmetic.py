"""Exact integer arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Divide, rounding towards negative infinity; Spark's ``div`` truncates towards zero."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def widen_to_decimal(count: Column) -> Column:
    """Cast a 64-bit count to decimal to avoid overflow in sums and products."""
    return count.cast("decimal(30, 0)")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null.

    Rounds half up to one decimal using integer arithmetic, as a double can fall just below a tie.
    """
    abs_part = F.abs(widen_to_decimal(part))
    abs_total = F.abs(widen_to_decimal(total))
    tenths = F.call_function("div", abs_part * 2000 + abs_total, abs_total * 2)
    signed_tenths = F.when((part < 0) != (total < 0), -tenths).otherwise(tenths)
    return F.when(total != 0, signed_tenths / 10)
