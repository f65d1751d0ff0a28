"""As-of and band joins between reports and daily bars.

A report at date d matches the bars of the same key from d to d + days.
Instead of a range join (a sort-merge join on the key with the range as a
residual filter, which compares a report with every bar of its company),
each report is expanded into its ``days + 1`` candidate dates and joined to
the bars on (key, date).  That is an equi-join on a high-cardinality key, so
a company with many bars is spread over many tasks, and when the candidate
side is small Spark's size check broadcasts it and the bars are never
shuffled.  :func:`asof_join` has no limit of days and sorts both sides
together instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _candidates(reports: DataFrame, key: str, date: str, bar_date: str, days: int) -> DataFrame:
    cand = reports.select(key, date).withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(days))))
    return cand.withColumn(bar_date, F.date_add(F.col(date), F.col("day_offset")))


def forward_dates(reports: DataFrame, key: str, date: str, bar_date: str, days: int = 7) -> DataFrame:
    """The distinct (key, bar date) pairs a forward join of ``reports`` can match."""
    return _candidates(reports, key, date, bar_date, days).select(key, bar_date).distinct()


def band_join(
    reports: DataFrame,
    bars: DataFrame,
    key: str,
    date: str,
    bar_date: str,
    value: str,
    days: int = 7,
) -> DataFrame:
    """Every bar within ``days`` on or after each report date.

    Columns: ``key, date, bar_date, value, day_offset``.  A report with no
    such bar keeps one row with NULL bar date, value and offset.  Matches
    come from an inner join (either side may be broadcast); reports without
    any are added back by an anti join on the reports' own keys.
    """
    hits = _candidates(reports, key, date, bar_date, days).join(bars.select(key, bar_date, value), [key, bar_date])
    hits = hits.select(key, date, bar_date, value, F.col("day_offset").cast("int"))
    misses = reports.select(key, date).join(hits.select(key, date), [key, date], "left_anti")
    misses = misses.select(
        key,
        date,
        F.lit(None).cast("date").alias(bar_date),
        F.lit(None).cast("double").alias(value),
        F.lit(None).cast("int").alias("day_offset"),
    )
    return hits.unionByName(misses)


def asof_forward_join(
    reports: DataFrame,
    bars: DataFrame,
    key: str,
    date: str,
    bar_date: str,
    value: str,
    days: int = 7,
) -> DataFrame:
    """The earliest bar within ``days`` on or after each report date.

    One row per row of ``reports`` (keyed by ``key, date``); with no bar,
    NULL bar date and value.  The value is the earliest bar's even when
    NULL.  Candidates meet bars in an inner join, so Spark may broadcast
    whichever side its size check finds small (a left join could only
    broadcast the bars); matches are reduced per report with ``min``/
    ``min_by`` combined map-side, and reports without a match are kept by a
    left join of the small per-report result.
    """
    hits = _candidates(reports, key, date, bar_date, days).join(bars.select(key, bar_date, value), [key, bar_date])
    best = hits.groupBy(key, date).agg(F.min(bar_date).alias(bar_date), F.min_by(value, bar_date).alias(value))
    return reports.select(key, date).join(best, [key, date], "left")


def asof_join(
    rows: DataFrame,
    bars: DataFrame,
    key: str,
    date: str,
    bar_date: str,
    value: str,
    backward: bool = True,
    days: int | None = None,
    grain: str = "month",
) -> DataFrame:
    """Every row of ``rows`` with the nearest bar on or before its date (or on or after it), however far away.

    Rows and bars are sorted together within each key and calendar month (or
    ``grain``), so one key spreads over many tasks.  A row that finds no bar in
    its own month takes the last one of the months before, which is carried
    over from one small summary per key and month.  ``days`` limits the
    distance.  Without a match, or with a NULL key or date, ``bar_date`` and
    ``value`` are NULL.  Of several bars on one date, that with the greatest
    value counts when looking back and the least when looking ahead.
    """
    near = F.col("at").asc() if backward else F.col("at").desc()
    outermost, period = (F.max if backward else F.min), F.trunc("at", grain).alias("period")
    bar = F.struct(F.col(bar_date).alias("at"), F.col(value).alias("value"))
    known = bars.where(F.col(key).isNotNull() & F.col(bar_date).isNotNull())
    known = known.groupBy(F.col(key).alias("key"), F.col(bar_date).alias("at")).agg(outermost(bar).alias("bar"))
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")
    asked = rows.select(F.col(key).alias("key"), F.col(date).alias("at"), row)
    both = asked.unionByName(known, allowMissingColumns=True).select("*", period)

    # On one date the bar comes first: it counts for the rows of that day.
    own = Window.partitionBy("key", "period").orderBy(near, F.col("row").isNotNull())
    found = both.withColumn("own", F.last("bar", ignorenulls=True).over(own)).where("row is not null")

    # One line per key and month: bounded by the calendar.
    months = both.groupBy("key", "period").agg(outermost("bar").alias("bar"))
    order = F.col("period").asc() if backward else F.col("period").desc()
    earlier = Window.partitionBy("key").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("key", "period", F.last("bar", ignorenulls=True).over(earlier).alias("carried"))

    match = F.when(F.col("at").isNotNull(), F.coalesce("own", "carried"))
    if days is not None:
        match = F.when(F.abs(F.datediff(match["at"], F.col("at"))) <= days, match)
    joined = found.join(carried, ["key", "period"], "left").withColumn("match", match)
    return joined.select("row.*", F.col("match.at").alias(bar_date), F.col("match.value").alias(value))
