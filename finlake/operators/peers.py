"""Peer statistics per group (for example per sector).

Benchmarks are computed by one grouped aggregate and joined back on the
group with NULL matching NULL, rather than as windows over the group: a
window sends every row of a group to one task, while the aggregate combines
partial means map-side and ships one small row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.operators.median import exact_medians


def group_benchmarks(
    df: DataFrame,
    group: str,
    medians: Sequence[tuple[str, str]] = (),
    means: Sequence[tuple[str, str]] = (),
    count_name: str | None = None,
) -> DataFrame:
    """Per ``group`` value (NULL being one group): exact interpolated medians and means.

    ``medians`` and ``means`` are ``(output, input column)`` pairs; NULL
    inputs are skipped and a group with none left gives NULL.  Means and the
    count are one grouped aggregate combined map-side; medians come from
    :func:`~finlake.operators.median.exact_medians`, which spreads a large
    group over many tasks.
    """
    aggs = [F.count(F.lit(1)).alias(count_name or "__rows")]
    aggs += [F.avg(src).alias(out) for out, src in means]
    out = df.groupBy(group).agg(*aggs)
    if medians:
        med = exact_medians(df, group, medians).withColumnRenamed(group, "__mg")
        out = out.join(med, out[group].eqNullSafe(med["__mg"]), "left").drop("__mg")
    order = ([count_name] if count_name else []) + [o for o, _ in medians] + [o for o, _ in means]
    return out.select(group, *order)


def attach_by_group(df: DataFrame, stats: DataFrame, group: str) -> DataFrame:
    """Left-join per-group statistics to every row, NULL group matching NULL group.

    The statistics hold one row per group; Spark broadcasts them when its
    size check finds them small, and otherwise joins by shuffle.
    """
    renamed = stats.withColumnRenamed(group, "__group")
    joined = df.join(renamed, df[group].eqNullSafe(renamed["__group"]), "left")
    return joined.drop("__group")
