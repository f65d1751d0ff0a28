"""Data-quality checks at their boundaries, on rows built here."""

import datetime as dt

from finlake.plans import checks

SNAP = "stock_ticker string, latest_report_date date, latest_price_date date, current_price double, shares_outstanding double, ttm_total_revenue double, current_market_cap double"
ANNUAL = "stock_ticker string, report_date date, measurement_date date, shares_outstanding double, close_price double, historical_market_cap double"
D0 = dt.date(2024, 1, 10)


def day(n):
    return D0 + dt.timedelta(days=n)


def annual(spark, rows):
    return spark.createDataFrame(rows, ANNUAL)


def snapshot(spark, rows):
    return spark.createDataFrame(rows, SNAP)


def test_non_negative_zero_and_null_pass(spark):
    a = annual(spark, [("A", D0, None, -1.0, None, None), ("B", D0, None, 0.0, None, None), ("C", D0, None, None, None, None)])
    s = snapshot(spark, [("A", D0, D0, 1.0, 1.0, 1.0, 1.0)])
    rows = checks.non_negative(a, s).collect()
    assert [(r["table_name"], r["stock_ticker"], r["value"]) for r in rows] == [("annual_financials", "A", -1.0)]


def test_product_tolerance(spark):
    a = annual(spark, [("A", D0, None, 10.0, 10.0, 100.005), ("B", D0, None, 10.0, 10.0, 100.02), ("C", D0, None, 10.0, None, 100.0)])
    s = snapshot(spark, [("A", D0, D0, 1.0, 1.0, 1.0, 1.0)])
    rows = checks.calculation_integrity(a, s).collect()
    assert [(r["stock_ticker"], r["expected_value"]) for r in rows] == [("B", 100.0)]


def test_date_gap_bounds(spark):
    a = annual(spark, [(t, D0, None if g is None else day(g), 1.0, 1.0, 1.0) for t, g in [("A", -1), ("B", 0), ("C", 7), ("D", 8), ("E", None)]])
    rows = checks.max_date_gap(a).collect()
    assert sorted((r["stock_ticker"], r["gap_days"]) for r in rows) == [("A", -1), ("D", 8)]


def test_recency_bounds(spark):
    s = snapshot(spark, [(t, D0, None if g is None else day(-g), 1.0, 1.0, 1.0, 1.0) for t, g in [("A", -1), ("B", 0), ("C", 14), ("D", 15), ("E", None)]])
    rows = checks.is_recent(s, D0.isoformat()).collect()
    assert sorted((r["stock_ticker"], r["age_days"]) for r in rows) == [("A", -1), ("D", 15)]


def test_not_null(spark):
    s = snapshot(spark, [("A", D0, D0, 1.0, 0.0, 1.0, 0.0), ("B", D0, D0, 1.0, None, 1.0, None)])
    rows = checks.not_null(s).collect()
    assert sorted((r["stock_ticker"], r["column_name"]) for r in rows) == [("B", "current_market_cap"), ("B", "shares_outstanding")]


def test_quality_report_counts_every_check_even_when_zero(spark):
    a = annual(spark, [("A", D0, day(9), -1.0, 1.0, 5.0)])
    s = snapshot(spark, [("A", D0, None, -1.0, None, -1.0, None)])
    rows = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in checks.quality_report(a, s, D0.isoformat()).collect()}
    assert len(rows) == 11
    assert rows[("annual_financials", "measurement_date", "date_gap")] == 1
    assert rows[("annual_financials", "historical_market_cap", "product")] == 1
    assert rows[("annual_financials", "shares_outstanding", "non_negative")] == 1
    assert rows[("ttm_snapshot", "current_market_cap", "not_null")] == 1
    assert rows[("ttm_snapshot", "current_market_cap", "product")] == 0
    assert rows[("ttm_snapshot", "latest_price_date", "recent")] == 0
    assert rows[("ttm_snapshot", "ttm_total_revenue", "non_negative")] == 1
