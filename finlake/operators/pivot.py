"""Long <-> wide reshaping without extra scans or jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_winning_fetch(
    cells: DataFrame,
    report_keys: Sequence[str],
    name_col: str,
    value_col: str,
    order_col: str,
    names: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pivot (report, item, value) cells into one wide row per report, from its latest fetch only.

    The winning fetch of a report is its greatest ``order_col``.  An item
    takes its value from that fetch; an item the winning fetch lacks is NULL
    even if an older fetch had it, because the whole row is replaced.

    One grouped aggregate does it: per item, the greatest ``order_col``
    among that item's cells and the value at it (the greatest, where one fetch
    names an item twice); the value is kept only when that order equals the
    report's.  Spark combines cells map-side, so the
    shuffle carries about one partial row per report and task.  ``carry``
    columns (such as the load id) come from the winning fetch.
    """
    aggs = [F.max(order_col).alias("__win")]
    aggs += [F.max_by(c, order_col).alias(c) for c in carry]
    for i, name in enumerate(names):
        cell = F.struct(F.col(order_col).alias("at"), F.col(value_col).alias("value"))
        aggs.append(F.max(F.when(F.col(name_col) == name, cell)).alias(f"__i{i}"))
    wide = cells.groupBy(*report_keys).agg(*aggs)
    items = [F.when(F.col(f"__i{i}.at") == F.col("__win"), F.col(f"__i{i}.value")).alias(n) for i, n in enumerate(names)]
    return wide.select(*report_keys, *items, *carry, F.col("__win").alias(order_col))


def pivot_columns(
    df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    outputs: Sequence[tuple[str, str]],
    default: float | None = None,
) -> DataFrame:
    """Long -> wide by conditional ``max``: ``outputs`` maps each name to its column.

    With a ``default`` every missing, NULL or smaller amount counts as the
    default (``max(when(name = x, value) else default)``).
    """
    aggs = []
    for name, column in outputs:
        v = F.when(F.col(name_col) == name, F.col(value_col))
        if default is not None:
            v = F.greatest(F.coalesce(v, F.lit(default)), F.lit(default))
        aggs.append(F.max(v).alias(column))
    return df.groupBy(*keys).agg(*aggs)


def unpivot_labelled(
    df: DataFrame,
    keep: Sequence[str],
    entries: Sequence[tuple[dict[str, object], Column]],
    value_name: str,
) -> DataFrame:
    """Wide -> long in one pass: each entry gives constant label columns and a value.

    Every input row yields ``len(entries)`` rows, NULL values included.  It
    is a projection and a generator over each row, with no shuffle and one
    scan (a chain of unions would scan the input once per entry).
    """
    structs = []
    for labels, value in entries:
        fields = [F.lit(v).alias(k) for k, v in labels.items()]
        structs.append(F.struct(*fields, value.cast("double").alias(value_name)))
    label_names = list(entries[0][0].keys())
    return df.select(*keep, F.inline(F.array(*structs))).select(*keep, *label_names, value_name)
