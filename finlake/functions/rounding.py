"""Rounding that gives the same digits on every engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    Written as ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d`` so that a double
    just below a half is not pushed up by a decimal conversion; adding 0.0
    turns a negative zero into zero.
    """
    c = F.col(x) if isinstance(x, str) else x
    scale = float(10**digits)
    return F.signum(c) * F.floor(F.abs(c) * scale + 0.5) / scale + F.lit(0.0)
