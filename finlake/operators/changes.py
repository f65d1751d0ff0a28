"""Differences between two versions of a keyed table, counted per entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

TOLERANCE = 1e-9  # relative; sums may be added up in another order


def _differs(old: Column, new: Column, number: bool) -> Column:
    if not number:
        return ~old.eqNullSafe(new)
    far = F.abs(old - new) > TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    return ~old.eqNullSafe(new) & F.coalesce(far, F.lit(True))


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str], entity: str) -> DataFrame:
    """Per ``entity`` with any difference: how many keys were ``added``, ``changed`` and ``removed``.

    Both versions hold a row per ``keys``, which include ``entity``; NULL
    equals NULL.  They are stacked and grouped by key once, not joined.
    """
    values = [f for f in new.schema.fields if f.name not in keys]
    row = F.struct(F.lit(True).alias("there"), *(F.col(f"`{f.name}`") for f in values))
    sides = [df.select(*keys, row.alias("row"), F.lit(i).alias("side")) for i, df in enumerate((old, new))]
    both = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.any_value(F.when(F.col("side") == 0, F.col("row")), ignoreNulls=True).alias("old"),
        F.any_value(F.when(F.col("side") == 1, F.col("row")), ignoreNulls=True).alias("new"),
    )
    changed = F.lit(False)
    for f in values:
        number = isinstance(f.dataType, (DoubleType, FloatType))
        changed = changed | _differs(F.col("old")[f.name], F.col("new")[f.name], number)
    counts = {
        "added": F.col("old").isNull(),
        "changed": F.col("old").isNotNull() & F.col("new").isNotNull() & changed,
        "removed": F.col("new").isNull(),
    }
    found = both.groupBy(entity).agg(*(F.count_if(test).cast("bigint").alias(name) for name, test in counts.items()))
    return found.where("added + changed + removed > 0")
