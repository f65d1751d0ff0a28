"""The universe: the set of tickers every load is restricted to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlake.functions.names import normalize_ticker


def universe_tickers(ticker_list: DataFrame, column: str = "ticker") -> DataFrame:
    """Distinct normalised symbols of a universe file; empty and NULL lines dropped."""
    t = normalize_ticker(column)
    return ticker_list.select(t.alias("ticker")).filter("ticker IS NOT NULL").distinct()


def restrict_to_universe(df: DataFrame, universe: DataFrame, column: str = "ticker") -> DataFrame:
    """Rows whose ticker, as landed, equals a universe symbol exactly.

    A left semi join: Spark broadcasts the universe when its size check
    finds it small and otherwise shuffles both sides by ticker.
    """
    u = universe.select("ticker").withColumnRenamed("ticker", "__universe_ticker")
    return df.join(u, df[column] == u["__universe_ticker"], "left_semi")


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a universe file: a CSV with a header row and a ``ticker`` column."""
    return spark.read.csv(path, header=True).select("ticker")


def write_universe_csv(df: DataFrame, path: str) -> None:
    """Write a selection as a new CSV folder with a header row (an existing folder is an error)."""
    df.write.csv(path, header=True)
