"""Exact integer arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_div(a: Column, b: Column | int) -> Column:
    """Floor of ``a / b`` for a >= 0 and b > 0, exact for values below 2**53."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a - F.pmod(a, b)) / b).cast("long")


def hundredths_share(part: Column, total: Column) -> Column:
    """``100 * part / total`` rounded half up to two decimals, as decimal(15,2)."""
    hundredths = exact_div(part * 20000 + total, total * 2)
    return (hundredths.cast("decimal(17,0)") / F.lit(100)).cast("decimal(15,2)")
