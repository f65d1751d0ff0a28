"""Period-over-period growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_growth(df: DataFrame, keys: Sequence[str], date: str, measures: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``(x - previous x) / |previous x|`` per ``(output, measure)`` pair.

    Previous is the key's prior row by ``date``, even across a missing
    period.  NULL for a key's first row, a NULL value, or a zero base.
    """
    w = Window.partitionBy(*keys).orderBy(date)
    out = df
    for name, measure in measures:
        prev = F.lag(measure).over(w)
        out = out.withColumn(name, F.try_divide(F.col(measure) - prev, F.abs(prev)))
    return out
