"""Ratios, benchmarks, unpivots, growth and the liquidity split on hand-computed cases."""

import datetime as dt

import pytest
from builders import d

from finlake.plans import marts, views
from finlake.plans.statements import SNAPSHOT_COLUMNS

SNAP_SCHEMA = ", ".join(
    f"{c} {'string' if c == 'stock_ticker' else 'date' if c.endswith('_date') else 'double'}" for c in SNAPSHOT_COLUMNS
)
PROFILE_SCHEMA = (
    "stock_ticker string, company_name string, sector string, industry string, employee_count bigint, "
    "business_summary string, city string, country string, market_cap double, load_id string"
)


def snapshot(spark, rows):
    data = []
    for r in rows:
        base = {"latest_report_date": d("2024-09-30"), "latest_price_date": d("2024-12-31"), **r}
        data.append(tuple(base.get(c) for c in SNAPSHOT_COLUMNS))
    return spark.createDataFrame(data, SNAP_SCHEMA)


def profile(spark, rows):
    return spark.createDataFrame([(t, t, s, None, 10, None, None, None, 1.0, "L1") for t, s in rows], PROFILE_SCHEMA)


def test_multiples_use_price_and_per_share_figures(spark):
    snap = snapshot(spark, [
        {"stock_ticker": "A", "current_price": 50.0, "ttm_eps": 2.0, "ttm_total_revenue": 1000.0, "shares_outstanding": 100.0, "current_market_cap": 5000.0},
        {"stock_ticker": "Z", "current_price": 50.0, "ttm_eps": 2.0, "ttm_total_revenue": 1000.0, "shares_outstanding": 0.0, "current_market_cap": 0.0},
    ])
    rows = {r["stock_ticker"]: r for r in marts.current_valuation(snap, profile(spark, [("A", "Tech"), ("Z", "Tech")])).collect()}
    assert rows["A"]["pe_ratio"] == 25.0 and rows["A"]["ps_ratio"] == 5.0
    assert rows["A"]["current_market_cap_billions"] == pytest.approx(5e-6)
    assert rows["Z"]["pe_ratio"] == 25.0 and rows["Z"]["ps_ratio"] is None and rows["Z"]["revenue_per_share"] is None
    assert rows["A"]["sector_median_pe"] == 25.0


def test_null_sector_companies_form_one_peer_group(spark):
    snap = snapshot(spark, [
        {"stock_ticker": "A", "current_price": 10.0, "ttm_eps": 1.0},
        {"stock_ticker": "B", "current_price": 30.0, "ttm_eps": 1.0},
        {"stock_ticker": "C", "current_price": 99.0, "ttm_eps": 1.0},
    ])
    prof = profile(spark, [("A", None), ("C", "Energy")])
    rows = {r["stock_ticker"]: r for r in marts.current_valuation(snap, prof).collect()}
    assert rows["A"]["sector_median_pe"] == 20.0 and rows["B"]["sector_median_pe"] == 20.0
    assert rows["C"]["sector_median_pe"] == 99.0
    heat = marts.sector_heatmap(snap, prof).collect()
    assert {r["sector"] for r in heat} == {"Energy"} and len(heat) == 8


def test_median_is_exact_and_interpolated_with_negatives(spark):
    prices = [-10.0, 10.0, 20.0, 40.0, None]
    snap = snapshot(spark, [{"stock_ticker": f"T{i}", "current_price": p, "ttm_eps": 1.0} for i, p in enumerate(prices)])
    prof = profile(spark, [(f"T{i}", "S") for i in range(5)])
    med = marts.sector_medians(snap, prof).collect()[0]
    assert med["pe_ratio"] == 15.0
    bench = marts.sector_benchmarks(marts.valuation_metrics(snap, prof)).collect()[0]
    assert bench["companies"] == 5 and bench["sector_median_pe"] == 15.0


def test_heatmap_rounds_half_away_from_zero(spark):
    snap = snapshot(spark, [{"stock_ticker": "A", "ttm_gross_profit": 1.0, "ttm_total_revenue": 8.0}])
    rows = {r["metric"]: r for r in marts.sector_heatmap(snap, profile(spark, [("A", "S")])).collect()}
    assert rows["Gross Margin"]["value"] == 12.5 and rows["Gross Margin"]["display_order"] == 1
    assert rows["P/E Ratio"]["value"] is None and rows["P/E Ratio"]["metric_type"] == "valuation"


def test_line_items_keep_nulls_and_count_21(spark):
    snap = snapshot(spark, [{"stock_ticker": "A", "ttm_total_revenue": 5.0}])
    rows = marts.ttm_line_items(snap).collect()
    assert len(rows) == 21
    assert sum(r["amount"] is not None for r in rows) == 1


def test_liquidity_split_clamps_negative_and_null_amounts(spark):
    snap = snapshot(spark, [{"stock_ticker": "A", "total_assets": 100e9, "current_assets": None, "cash_and_cash": 10e9,
                             "total_debt": 70e9, "stockholders_equity": -5e9}])
    rows = {r["component"]: r for r in marts.liquidity_capital_structure(marts.ttm_line_items(snap)).collect()}
    assert rows["Cash & Equivalents"]["amount"] == 10.0
    assert rows["Current Assets (ex-Cash)"]["amount"] == -10.0
    assert rows["Non-Current Assets"]["amount"] == 100.0
    assert rows["Total Debt"]["amount"] == 70.0 and rows["Stockholders Equity"]["amount"] == 0.0
    assert rows["Other Liabilities"]["amount"] == 30.0
    assert all(r["total_reference"] == 100.0 for r in rows.values())


ANNUAL_SCHEMA = "stock_ticker string, report_date date, total_revenue double, net_income double, dividends_paid double"


def test_growth_divides_by_the_absolute_previous_value(spark):
    df = spark.createDataFrame([("A", d("2022-12-31"), 1.0, -50.0, None), ("A", d("2023-12-31"), 2.0, 25.0, None)], ANNUAL_SCHEMA)
    rows = marts.annual_period_growth(df).orderBy("report_date").collect()
    assert rows[1]["yoy_net_income_growth"] == 1.5 and rows[0]["yoy_revenue_growth"] is None


def test_growth_drops_years_without_revenue_growth_after_ranking(spark):
    rows = [("A", dt.date(2020 + i, 12, 31), r, 1.0, None) for i, r in enumerate([100.0, 0.0, 80.0, 120.0])]
    out = marts.yoy_growth(spark.createDataFrame(rows, ANNUAL_SCHEMA)).collect()
    assert len(out) == 6
    rev = {r["financial_year_label"]: r["growth_value"] for r in out if r["metric_order"] == 1}
    assert rev == {"FY-2": -100.0, "FY0 (Latest)": 50.0}
    assert all(r["growth_value"] is None for r in out if r["metric_order"] == 3)


def test_scorecard_direction_respects_lower_is_better(spark):
    snap = snapshot(spark, [
        {"stock_ticker": "A", "current_price": 10.0, "ttm_eps": 1.0},
        {"stock_ticker": "B", "current_price": 30.0, "ttm_eps": 1.0},
    ])
    val = marts.current_valuation(snap, profile(spark, [("A", "S"), ("B", "S")]))
    rows = {(r["stock_ticker"], r["metric"]): r for r in views.company_scorecard(val).collect()}
    assert rows[("A", "pe_ratio")]["direction"] == "better" and rows[("B", "pe_ratio")]["direction"] == "worse"
    assert rows[("A", "roe")]["direction"] is None
    assert len(rows) == 18


def test_screener_quadrants(spark):
    snap = snapshot(spark, [
        {"stock_ticker": "A", "current_price": 10.0, "ttm_eps": 1.0, "ttm_net_income": 5.0, "ttm_total_revenue": 10.0},
        {"stock_ticker": "B", "current_price": 30.0, "ttm_eps": 1.0, "ttm_net_income": 1.0, "ttm_total_revenue": 10.0},
    ])
    val = marts.current_valuation(snap, profile(spark, [("A", "S"), ("B", "S")]))
    rows = {r["stock_ticker"]: r["quadrant"] for r in views.company_screener(val).collect()}
    assert rows == {"A": "cheap_profitable", "B": "expensive_unprofitable"}
