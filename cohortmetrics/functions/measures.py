"""Numeric helpers for report measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def safe_pct(num: Column, den: Column) -> Column:
    """num / den as a double, times 100, rounded half away from zero to one decimal.

    NULL when the divisor is 0.  The order divide, multiply, round in doubles
    is kept on purpose: 23/80 gives 28.7.
    """
    quotient = F.try_divide(num.cast("double"), den.cast("double"))
    return F.round(quotient * F.lit(100.0), 1)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint (0 for none)."""
    return F.count_if(cond).cast("bigint")
