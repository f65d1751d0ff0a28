"""Audit of restated landed data.

The provider re-sends periods and bars, and sometimes with other values:
statements get restated, a bar fetched during trading hours is partial, and
a late re-fetch after a stock split re-sends history with adjusted prices.
These reports show where the merged tables' values came from a restatement.

Both are grouped aggregates over the landed rows, combined map-side, so a
symbol that was fetched thousands of times sends one partial row per task
and value; windows only ever span the few distinct values of one item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.dates import utc_date
from finlake.functions.rounding import round_half_away
from finlake.plans.ingest import price_rows, statement_rows
from finlake.sources.universe import restrict_to_universe

ITEM = ["ticker", "statement", "period", "report_date", "column_name"]


def statement_restatements(cells: DataFrame, universe: DataFrame) -> DataFrame:
    """Every value version of report items that landed with more than one value.

    One row per (report item, value): when it was first and last fetched and
    how many fetches carried it, numbered in order of first appearance.  A
    missing value (NULL or NaN) is a version of its own.
    """
    rows = statement_rows(restrict_to_universe(cells, universe))
    versions = rows.groupBy(*ITEM, "value").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("fetched_at").alias("fetches"),
    )
    item = Window.partitionBy(*ITEM)
    ordered = item.orderBy("first_fetched_at", F.col("value").asc_nulls_first())
    out = versions.withColumn("versions", F.count(F.lit(1)).over(item)).filter(F.col("versions") > 1)
    out = out.withColumn("version", F.row_number().over(ordered).cast("bigint"))
    return out.select(*ITEM, "version", "value", "first_fetched_at", "last_fetched_at", F.col("fetches").cast("bigint"))


def price_restatements(price_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars whose close changed between fetches: versions, first and final close, and their ratio.

    ``close_ratio`` is first over final close; a stock split shows up as the
    same ratio on many days of one ticker.  Only non-NULL closes count.
    """
    rows = price_rows(restrict_to_universe(price_bars, universe)).filter(F.col("close").isNotNull())
    per_bar = rows.groupBy("ticker", "trade_date").agg(
        F.count_distinct("close").alias("versions"),
        F.min_by("close", "fetched_at").alias("first_close"),
        F.max_by("close", "fetched_at").alias("final_close"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("final_fetched_at"),
    )
    return per_bar.filter(F.col("versions") > 1).select(
        "ticker",
        "trade_date",
        F.col("versions").cast("bigint"),
        "first_close",
        "final_close",
        F.try_divide(F.col("first_close"), F.col("final_close")).alias("close_ratio"),
        "first_fetched_at",
        "final_fetched_at",
    )


def split_adjustments(price_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Stock splits seen as re-fetches that changed earlier closes by one ratio.

    Each fetch of a bar is compared with the fetch before it, so two splits
    in a row show as two rows.  A bar whose earlier fetch ran on the trading
    day itself was still partial then and tells nothing.  One row per ticker,
    ratio (3 decimals, halves away from zero) and adjusting fetch: how many
    bars it adjusted and their first and last trading day (the split took
    effect after the last).
    """
    rows = price_rows(restrict_to_universe(price_bars, universe)).where("close is not null")
    fetches = rows.groupBy("ticker", "trade_date", "fetched_at").agg(F.max("close").alias("close"))
    by_fetch = Window.partitionBy("ticker", "trade_date").orderBy("fetched_at")
    steps = fetches.withColumns(
        {"earlier_close": F.lag("close").over(by_fetch), "earlier_fetch": F.lag("fetched_at").over(by_fetch)}
    ).where(utc_date("earlier_fetch") > F.col("trade_date"))
    ratio = round_half_away(F.try_divide(F.col("earlier_close"), F.col("close")), 3)
    return (
        steps.withColumn("split_ratio", ratio)
        .where("split_ratio != 1")
        .groupBy("ticker", "split_ratio", F.col("fetched_at").alias("adjusted_at"))
        .agg(
            F.count("*").alias("days"),
            F.min("trade_date").alias("first_trade_date"),
            F.max("trade_date").alias("last_trade_date"),
        )
        .select("ticker", "split_ratio", "days", "first_trade_date", "last_trade_date", "adjusted_at")
    )


def price_load_coverage(price_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """One row per landed price load: when it ran, what it covered and how many universe tickers it missed.

    ``universe_missing`` counts universe tickers with no bar in that load,
    so a failed fetch shows up; sorting by ``first_fetched_at`` puts gaps
    between monthly loads and their retries next to each other.  The counts
    are grouped aggregates combined map-side; the universe size is a scalar
    subquery.
    """
    u = universe.select("ticker").withColumn("__u", F.lit(True))
    rows = price_bars.select("load_id", "ticker", "fetched_at", F.substring("date", 1, 10).cast("date").alias("trade_date"))
    per_load = rows.join(u, "ticker", "left").groupBy("load_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("ticker", "trade_date", "fetched_at").cast("bigint").alias("bars"),
        F.count_distinct("ticker").cast("bigint").alias("tickers"),
        F.count_distinct(F.when(F.col("__u"), F.col("ticker"))).cast("bigint").alias("universe_tickers"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
    )
    universe_size = universe.agg(F.count(F.lit(1))).scalar()
    return per_load.select(
        "load_id",
        "first_fetched_at",
        "last_fetched_at",
        "bars",
        "tickers",
        (universe_size - F.col("universe_tickers")).cast("bigint").alias("universe_missing"),
        "first_trade_date",
        "last_trade_date",
    )


def statement_load_coverage(cells: DataFrame, universe: DataFrame) -> DataFrame:
    """One row per landed statement load: its fetch times, cells, reports, tickers and missed universe tickers.

    A report is (ticker, statement, period, report date).  Like
    :func:`price_load_coverage`, grouped aggregates and a scalar subquery.
    """
    u = universe.select("ticker").withColumn("__u", F.lit(True))
    rows = cells.select("load_id", "ticker", "statement", "period", F.to_date("report_date").alias("report_date"), "line_item", "fetched_at")
    per_load = rows.join(u, "ticker", "left").groupBy("load_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("ticker", "statement", "period", "report_date", "line_item", "fetched_at").alias("cells"),
        F.count_distinct("ticker", "statement", "period", "report_date").cast("bigint").alias("reports"),
        F.count_distinct("ticker").cast("bigint").alias("tickers"),
        F.count_distinct(F.when(F.col("__u"), F.col("ticker"))).cast("bigint").alias("universe_tickers"),
    )
    universe_size = universe.agg(F.count(F.lit(1))).scalar()
    return per_load.select(
        "load_id",
        "first_fetched_at",
        "last_fetched_at",
        "cells",
        "reports",
        "tickers",
        (universe_size - F.col("universe_tickers")).cast("bigint").alias("universe_missing"),
    )
