"""Statement alignment, trailing-twelve-month snapshot and annual financials.

Statements of one company match by calendar year (annual) or calendar
quarter (quarterly), not by exact date: some companies date their balance
and cash-flow statements a few days before the income statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.operators.asof import asof_forward_join, band_join
from finlake.operators.ranking import first_per_group, recency_rank
from finlake.schemas import BALANCE, CASH_FLOW, INCOME, LATEST_BALANCES, TTM_MEASURES

KEY = "stock_ticker"


def _absolute_dividends(df: DataFrame) -> DataFrame:
    return df.withColumn("dividends_paid", F.abs("dividends_paid"))


def _nearest_in_year(left: DataFrame, right: DataFrame, measures: list[str]) -> DataFrame:
    """Left-join each left row to the right row of the same ticker and calendar year nearest its date.

    Ties go to the later right date; no match leaves NULL measures.  The
    ranking window is partitioned by (ticker, year, left date), which the
    join's (ticker, year) partitioning already satisfies: no extra shuffle.
    """
    r = right.select(KEY, F.year("report_date").alias("_y"), F.col("report_date").alias("_rd"), *measures)
    joined = left.join(r, [KEY, "_y"], "left")
    gap = F.abs(F.datediff(F.col("_rd"), F.col("report_date")))
    best = first_per_group(joined, [KEY, "_y", "report_date"], [gap.asc_nulls_last(), F.col("_rd").desc_nulls_last()])
    return best.drop("_rd")


def align_annual_statements(income: DataFrame, balance: DataFrame, cash_flow: DataFrame) -> DataFrame:
    """One row per staged annual income report with the same year's balance and cash flow."""
    left = income.drop("load_id").withColumn("_y", F.year("report_date"))
    out = _nearest_in_year(left, balance, BALANCE.staged_columns)
    out = _nearest_in_year(out, cash_flow, CASH_FLOW.staged_columns)
    cols = [KEY, "report_type", "report_date", *INCOME.staged_columns, *BALANCE.staged_columns, *CASH_FLOW.staged_columns]
    return _absolute_dividends(out.select(*cols))


def _latest_in_quarter(df: DataFrame, measures: list[str]) -> DataFrame:
    q = df.select(KEY, F.year("report_date").alias("_y"), F.quarter("report_date").alias("_q"), "report_date", *measures)
    return first_per_group(q, [KEY, "_y", "_q"], [F.col("report_date").desc()]).drop("report_date")


def align_quarterly_statements(income: DataFrame, balance: DataFrame, cash_flow: DataFrame) -> DataFrame:
    """Quarterly income reports joined to the same calendar quarter's balance and cash flow, ranked newest first.

    A statement with several reports in one quarter uses its latest; a
    quarter lacking either statement is dropped.
    """
    inc = income.select(KEY, F.year("report_date").alias("_y"), F.quarter("report_date").alias("_q"), "report_date", *INCOME.staged_columns)
    joined = inc.join(_latest_in_quarter(balance, BALANCE.staged_columns), [KEY, "_y", "_q"]).join(
        _latest_in_quarter(cash_flow, CASH_FLOW.staged_columns), [KEY, "_y", "_q"]
    )
    cols = [KEY, "report_date", *INCOME.staged_columns, *BALANCE.staged_columns, *CASH_FLOW.staged_columns]
    return recency_rank(_absolute_dividends(joined.select(*cols)), [KEY], "report_date")


def _trailing_aggregate(quarters: DataFrame, n: int = 4) -> DataFrame:
    """Per ticker, in one grouped aggregate: how many of the newest ``n`` quarters exist, their sums, and the newest balances."""
    top = quarters.filter(F.col("recency_rank") <= n)
    newest = F.col("recency_rank") == 1
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(newest, F.col("report_date"))).alias("latest_report_date"),
        *[F.max(F.when(newest, F.col(c))).alias(c) for c in LATEST_BALANCES],
        *[F.sum(c).alias(f"ttm_{c}") for c in TTM_MEASURES],
    ]
    return top.groupBy(KEY).agg(*aggs)


def ttm_sums(quarters: DataFrame, n: int = 4) -> DataFrame:
    """Sums of flows over each ticker's newest ``n`` joined quarters; tickers with fewer get no row."""
    agg = _trailing_aggregate(quarters, n).filter(F.col("_n") == n)
    return agg.select(KEY, *[f"ttm_{c}" for c in TTM_MEASURES])


def latest_balance(quarters: DataFrame) -> DataFrame:
    """Each ticker's balances from its newest joined quarter."""
    agg = _trailing_aggregate(quarters, 1)
    return agg.select(KEY, "latest_report_date", *LATEST_BALANCES)


def latest_price(prices: DataFrame) -> DataFrame:
    """Each ticker's newest bar date and its close (even when NULL); no age limit.

    A grouped ``max``/``max_by`` that Spark combines map-side, so a ticker
    with many bars sends one partial row per task.
    """
    return prices.groupBy(KEY).agg(
        F.max("measurement_date").alias("latest_price_date"),
        F.max_by("close_price", "measurement_date").alias("current_price"),
    )


SNAPSHOT_COLUMNS = [
    KEY,
    "latest_report_date",
    "latest_price_date",
    "current_price",
    *LATEST_BALANCES,
    *[f"ttm_{c}" for c in TTM_MEASURES],
    "current_market_cap",
]


def ttm_snapshot(income_q: DataFrame, balance_q: DataFrame, cash_flow_q: DataFrame, prices: DataFrame) -> DataFrame:
    """One current row per company: TTM flows, newest balances, latest price and market cap."""
    quarters = align_quarterly_statements(income_q, balance_q, cash_flow_q)
    agg = _trailing_aggregate(quarters, 4).filter(F.col("_n") == 4)
    snap = agg.join(latest_price(prices), KEY, "left")
    snap = snap.withColumn("current_market_cap", F.col("shares_outstanding") * F.col("current_price"))
    return snap.select(*SNAPSHOT_COLUMNS)


def price_band_matches(income_a: DataFrame, prices: DataFrame, days: int = 7) -> DataFrame:
    """Every bar of the same company within ``days`` on or after each annual report date."""
    return band_join(income_a, prices, KEY, "report_date", "measurement_date", "close_price", days)


def asof_report_price(income_a: DataFrame, prices: DataFrame, days: int = 7) -> DataFrame:
    """Each annual report's first bar within ``days`` on or after its date (looking forward only)."""
    return asof_forward_join(income_a, prices, KEY, "report_date", "measurement_date", "close_price", days)


def annual_financials(income_a: DataFrame, balance_a: DataFrame, cash_flow_a: DataFrame, prices: DataFrame, days: int = 7) -> DataFrame:
    """One priced row per annual report: aligned statements, as-of price and market cap."""
    return priced_reports(align_annual_statements(income_a, balance_a, cash_flow_a), prices, days)


def priced_reports(aligned: DataFrame, prices: DataFrame, days: int = 7) -> DataFrame:
    """Aligned annual reports with their as-of price and market cap."""
    price = asof_report_price(aligned, prices, days)
    out = aligned.join(price, [KEY, "report_date"], "left")
    out = out.withColumn("historical_market_cap", F.col("shares_outstanding") * F.col("close_price"))
    return out.select(*aligned.columns, "measurement_date", "close_price", "historical_market_cap")
