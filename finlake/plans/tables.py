"""Materialising warehouse tables with their layouts.

Staged prices are partitioned by month of trading day (a day partition
would hold one row per ticker: many tiny files) and historical metrics by
year of report date; the other tables are range-clustered by their keys so
Parquet statistics let readers skip row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.sources.sinks import period_start, write_clustered, write_partitioned

PRICE_PARTITION = "price_month"
HISTORY_PARTITION = "report_year"


def write_prices_by_month(staged_prices: DataFrame, path: str, laid_out: bool = False) -> None:
    """Write staged prices with one folder per ``price_month``, rows clustered by ticker.

    ``laid_out``: the rows come from a month-partitioned, ticker-clustered
    table (the merged prices), so no shuffle is needed.
    """
    month = period_start(F.col("measurement_date"), "month")
    write_partitioned(staged_prices, path, PRICE_PARTITION, month, cluster_by=["stock_ticker", "measurement_date"], laid_out=laid_out)


MERGED_PRICE_PARTITION = "trade_month"


def write_merged_prices(merged: DataFrame, path: str) -> None:
    """Write merged prices with one folder per ``trade_month``, rows clustered by ticker and day."""
    month = period_start(F.col("trade_date"), "month")
    write_partitioned(merged, path, MERGED_PRICE_PARTITION, month, cluster_by=["ticker", "trade_date"])


def read_prices_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read back a month-partitioned price table; the partition column is a date."""
    return spark.read.option("basePath", path).parquet(path).withColumn(PRICE_PARTITION, F.col(PRICE_PARTITION).cast("date"))


def write_history_by_year(history: DataFrame, path: str) -> None:
    """Write historical metrics with one folder per ``report_year``, rows clustered by ticker."""
    write_partitioned(history, path, HISTORY_PARTITION, F.year("report_date"), cluster_by=["stock_ticker", "report_date"])


def read_history_by_year(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn(HISTORY_PARTITION, F.col(HISTORY_PARTITION).cast("int"))


def write_table(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write a table clustered by its keys."""
    write_clustered(df, path, keys)
