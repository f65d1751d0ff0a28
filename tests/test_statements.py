"""Statement alignment, TTM snapshot and as-of pricing on hand-computed cases."""

from builders import balance, cash_flow, d, income, prices, quarters

from finlake.plans import statements


def _q_tables(spark, revenues, skip_balance=(), gross=None, dividends=None):
    dates = quarters(len(revenues))
    inc = income(spark, "quarterly", [
        {"stock_ticker": "A", "report_date": day, "total_revenue": r, "gross_profit": (gross or {}).get(i), "eps": 1.0}
        for i, (day, r) in enumerate(zip(dates, revenues))
    ])
    bal = balance(spark, "quarterly", [
        {"stock_ticker": "A", "report_date": day, "total_assets": 100.0 + i, "shares_outstanding": 10.0}
        for i, day in enumerate(dates) if i not in skip_balance
    ])
    cf = cash_flow(spark, "quarterly", [
        {"stock_ticker": "A", "report_date": day, "operating_cash_flow": 5.0, "dividends_paid": (dividends or {}).get(i)}
        for i, day in enumerate(dates)
    ])
    return inc, bal, cf


def _snapshot(spark, inc, bal, cf, bars=None):
    bars = bars if bars is not None else prices(spark, [("A", "2023-06-01", 50.0)])
    return statements.ttm_snapshot(inc, bal, cf, bars).collect()


def test_ttm_sums_newest_four(spark):
    rows = _snapshot(spark, *_q_tables(spark, [10, 20, 30, 40, 50]))
    assert rows[0]["ttm_total_revenue"] == 140.0
    assert rows[0]["latest_report_date"] == d(quarters(5)[-1])


def test_ttm_across_a_gap_skips_the_unjoined_quarter(spark):
    rows = _snapshot(spark, *_q_tables(spark, [10, 20, 30, 40, 50], skip_balance={3}))
    assert rows[0]["ttm_total_revenue"] == 110.0


def test_ttm_skips_nulls_and_all_null_is_null(spark):
    rows = _snapshot(spark, *_q_tables(spark, [1, 1, 1, 1], gross={0: 1.0, 2: 3.0, 3: 4.0}))
    assert rows[0]["ttm_gross_profit"] == 8.0
    rows = _snapshot(spark, *_q_tables(spark, [1, 1, 1, 1]))
    assert rows[0]["ttm_gross_profit"] is None


def test_short_history_gives_no_snapshot_row(spark):
    assert _snapshot(spark, *_q_tables(spark, [1, 2, 3])) == []


def test_dividends_are_made_absolute_before_summing(spark):
    rows = _snapshot(spark, *_q_tables(spark, [1, 1, 1, 1], dividends={0: -1.0, 1: -1.0, 2: 2.0, 3: -1.0}))
    assert rows[0]["ttm_dividends_paid"] == 5.0


def test_latest_price_keeps_a_null_close(spark):
    bars = prices(spark, [("A", "2024-01-02", 10.0), ("A", "2024-01-03", None)])
    row = statements.latest_price(bars).collect()[0]
    assert row["latest_price_date"] == d("2024-01-03") and row["current_price"] is None


def test_market_cap_is_shares_times_price_and_null_price_kept(spark):
    inc, bal, cf = _q_tables(spark, [1, 2, 3, 4])
    rows = _snapshot(spark, inc, bal, cf, prices(spark, [("B", "2024-01-02", 1.0)]))
    assert rows[0]["current_price"] is None and rows[0]["current_market_cap"] is None
    rows = _snapshot(spark, inc, bal, cf)
    assert rows[0]["current_market_cap"] == 500.0


def test_quarterly_fan_out_uses_the_latest_balance_in_the_quarter(spark):
    inc = income(spark, "quarterly", [{"stock_ticker": "A", "report_date": "2023-06-30", "total_revenue": 1.0}])
    bal = balance(spark, "quarterly", [
        {"stock_ticker": "A", "report_date": "2023-04-01", "total_assets": 1.0},
        {"stock_ticker": "A", "report_date": "2023-06-30", "total_assets": 2.0},
    ])
    cf = cash_flow(spark, "quarterly", [{"stock_ticker": "A", "report_date": "2023-06-28", "operating_cash_flow": 1.0}])
    rows = statements.align_quarterly_statements(inc, bal, cf).collect()
    assert len(rows) == 1 and rows[0]["total_assets"] == 2.0 and rows[0]["recency_rank"] == 1


def test_annual_statements_match_by_calendar_year(spark):
    inc = income(spark, "annual", [{"stock_ticker": "A", "report_date": "2023-12-31", "total_revenue": 1.0}])
    bal = balance(spark, "annual", [{"stock_ticker": "A", "report_date": "2023-12-29", "total_assets": 7.0}])
    cf = cash_flow(spark, "annual", [])
    rows = statements.align_annual_statements(inc, bal, cf).collect()
    assert rows[0]["report_date"] == d("2023-12-31") and rows[0]["total_assets"] == 7.0
    assert rows[0]["operating_cash_flow"] is None


def test_annual_fan_out_takes_the_nearest_report(spark):
    inc = income(spark, "annual", [
        {"stock_ticker": "A", "report_date": "2023-01-01", "total_revenue": 1.0},
        {"stock_ticker": "A", "report_date": "2023-12-31", "total_revenue": 2.0},
    ])
    bal = balance(spark, "annual", [
        {"stock_ticker": "A", "report_date": "2023-01-01", "total_assets": 10.0},
        {"stock_ticker": "A", "report_date": "2023-12-31", "total_assets": 20.0},
    ])
    rows = statements.align_annual_statements(inc, bal, cash_flow(spark, "annual", [])).orderBy("report_date").collect()
    assert [r["total_assets"] for r in rows] == [10.0, 20.0]


def test_nearest_tie_goes_to_the_later_report(spark):
    inc = income(spark, "annual", [{"stock_ticker": "A", "report_date": "2023-06-15", "total_revenue": 1.0}])
    bal = balance(spark, "annual", [
        {"stock_ticker": "A", "report_date": "2023-06-10", "total_assets": 1.0},
        {"stock_ticker": "A", "report_date": "2023-06-20", "total_assets": 2.0},
    ])
    rows = statements.align_annual_statements(inc, bal, cash_flow(spark, "annual", [])).collect()
    assert rows[0]["total_assets"] == 2.0


def test_asof_price_looks_forward_up_to_seven_days(spark):
    reports = income(spark, "annual", [
        {"stock_ticker": "A", "report_date": "2023-01-10", "total_revenue": 1.0},
        {"stock_ticker": "B", "report_date": "2023-01-10", "total_revenue": 1.0},
        {"stock_ticker": "C", "report_date": "2023-01-10", "total_revenue": 1.0},
        {"stock_ticker": "D", "report_date": "2023-01-10", "total_revenue": 1.0},
    ])
    bars = prices(spark, [
        ("A", "2023-01-09", 1.0), ("A", "2023-01-12", 2.0), ("A", "2023-01-13", 3.0),
        ("B", "2023-01-17", 7.0),
        ("C", "2023-01-18", 8.0),
        ("D", "2023-01-10", None), ("D", "2023-01-11", 4.0),
    ])
    got = {r["stock_ticker"]: (r["measurement_date"], r["close_price"]) for r in statements.asof_report_price(reports, bars).collect()}
    assert got["A"] == (d("2023-01-12"), 2.0)
    assert got["B"] == (d("2023-01-17"), 7.0)
    assert got["C"] == (None, None)
    assert got["D"] == (d("2023-01-10"), None)


def test_price_band_lists_every_match_and_keeps_unmatched_reports(spark):
    reports = income(spark, "annual", [
        {"stock_ticker": "A", "report_date": "2023-01-10", "total_revenue": 1.0},
        {"stock_ticker": "C", "report_date": "2023-01-10", "total_revenue": 1.0},
    ])
    bars = prices(spark, [("A", "2023-01-10", 1.0), ("A", "2023-01-17", 2.0), ("A", "2023-01-18", 3.0), ("C", "2023-01-18", 8.0)])
    rows = statements.price_band_matches(reports, bars).orderBy("stock_ticker", "day_offset").collect()
    assert [(r["stock_ticker"], r["day_offset"]) for r in rows] == [("A", 0), ("A", 7), ("C", None)]
    assert rows[2]["measurement_date"] is None


def test_annual_financials_market_cap(spark):
    inc = income(spark, "annual", [{"stock_ticker": "A", "report_date": "2023-12-31", "total_revenue": 1000.0, "eps": 2.0}])
    bal = balance(spark, "annual", [{"stock_ticker": "A", "report_date": "2023-12-31", "total_assets": 5.0, "shares_outstanding": 100.0}])
    cf = cash_flow(spark, "annual", [{"stock_ticker": "A", "report_date": "2023-12-31", "operating_cash_flow": 1.0, "dividends_paid": -3.0}])
    rows = statements.annual_financials(inc, bal, cf, prices(spark, [("A", "2024-01-02", 50.0)])).collect()
    assert rows[0]["historical_market_cap"] == 5000.0 and rows[0]["dividends_paid"] == 3.0
    assert rows[0]["measurement_date"] == d("2024-01-02")
