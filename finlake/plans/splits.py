"""Prices on today's share basis, from staged bars and the feed of stock splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.dates import utc_date
from finlake.operators.merge import latest_per_key

PRICES = ("open", "high", "low", "close")


def current_splits(stock_splits: DataFrame) -> DataFrame:
    """One row per (ticker, ex_date): the newest fetch that has a usable ratio (finite and above 0)."""
    usable = stock_splits.where("ratio > 0 and ratio < double('Infinity')")
    rows = usable.select("ticker", F.col("ex_date").cast("date").alias("ex_date"), "ratio", "fetched_at")
    return latest_per_key(rows, ["ticker", "ex_date"], "fetched_at", ["ratio", "fetched_at"]).drop("fetched_at")


def adjusted_prices(merged: DataFrame, stock_splits: DataFrame) -> DataFrame:
    """Every merged bar with prices divided, and volume multiplied, by the splits it doesn't include yet.

    The provider adjusts what it sends for the splits up to the fetch, so
    only splits after both the trading day and the fetch count.  A ticker's
    splits (a handful over decades) travel as one array, so bars are joined
    once and never multiplied.
    """
    splits = current_splits(stock_splits).groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("ex_date", "ratio"))).alias("splits")
    )
    known_until = F.greatest("trade_date", utc_date("fetched_at"))
    later = F.filter("splits", lambda s: s["ex_date"] > F.col("known_until"))
    factor = F.aggregate(later, F.lit(1.0), lambda product, s: product * s["ratio"])
    bars = merged.withColumn("known_until", known_until).join(splits, "ticker", "left")
    bars = bars.withColumn("split_factor", F.coalesce(factor, F.lit(1.0)))
    return bars.select(
        F.col("ticker").alias("stock_ticker"),
        F.col("trade_date").alias("measurement_date"),
        *((F.col(c) / F.col("split_factor")).alias(f"{c}_price") for c in PRICES),
        (F.col("volume") * F.col("split_factor")).alias("trading_volume"),
        "split_factor",
        "load_id",
    )
