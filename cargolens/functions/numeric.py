"""Numeric helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round the binary value after scaling by 10^digits, ties to even.

    This matches NumPy's ``round``; Spark's ``round`` rounds half up and
    ``bround`` works on the decimal expansion, so both differ on some values.
    """
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def no_negative_zero(c: Column) -> Column:
    """Turn -0.0 into 0.0 so equal values compare and hash alike."""
    return c + F.lit(0.0)
