"""Dashboard tables on rows whose results are worked out by hand."""

from builders import d, income

from finlake.plans import marts, views


def test_growth_matrix_puts_each_year_in_its_column(spark):
    rows = [
        ("A", "FY0 (Latest)", 1, "Revenue growth", 1, 10.0),
        ("A", "FY-1", 2, "Revenue growth", 1, 20.0),
        ("A", "FY-3", 4, "Revenue growth", 1, 40.0),
        ("A", "FY-4", 5, "Revenue growth", 1, 50.0),
        ("A", "FY-1", 2, "Dividend growth", 3, None),
        ("A", "FY-2", 3, "Dividend growth", 3, -3.0),
    ]
    schema = "stock_ticker string, financial_year_label string, recency_rank bigint, metric_name string, metric_order bigint, growth_value double"
    found = {r.metric_name: (r.metric_order, r.fy0, r.fy_1, r.fy_2, r.fy_3) for r in views.growth_matrix(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"Revenue growth": (1, 10.0, 20.0, None, 40.0), "Dividend growth": (3, None, None, -3.0, None)}


def test_company_trend_keeps_four_years_and_their_figures(spark):
    rows = [("A", d(f"{2024 - i}-12-31"), i + 1, f"FY-{i}", 1.0 + i, 10.0 + i, 20.0 + i, 30.0 + i) for i in range(5)]
    schema = (
        "stock_ticker string, report_date date, recency_rank bigint, financial_year_label string, "
        "revenue_per_share double, net_profit_margin double, eps double, free_cash_flow_per_share double"
    )
    found = views.company_trend(spark.createDataFrame(rows, schema)).orderBy("recency_rank").collect()
    assert [r.recency_rank for r in found] == [1, 2, 3, 4]
    last = found[3]
    assert (last.revenue_per_share, last.net_profit_margin, last.eps, last.free_cash_flow_per_share) == (4.0, 13.0, 23.0, 33.0)
    assert (last.report_date, last.financial_year_label) == (d("2021-12-31"), "FY-3")


def test_sector_matrix_puts_each_metric_in_its_column(spark):
    labels = ["Gross Margin", "Net Margin", "FCF Margin", "ROE", "P/E Ratio", "P/S Ratio", "Current Ratio", "Debt/Equity"]
    rows = [("Energy", label, float(i)) for i, label in enumerate(labels)]
    (row,) = views.sector_matrix(spark.createDataFrame(rows, "sector string, metric string, value double")).collect()
    assert row.asDict() == {
        "sector": "Energy",
        "gross_margin": 0.0,
        "net_margin": 1.0,
        "fcf_margin": 2.0,
        "roe": 3.0,
        "pe_ratio": 4.0,
        "ps_ratio": 5.0,
        "current_ratio": 6.0,
        "debt_to_equity": 7.0,
    }


def test_liquidity_ratios(spark):
    rows = [
        ("A", d("2023-12-31"), 60.0, 20.0, 10.0, 7.0, 80.0, 90.0, 30.0),
        ("B", d("2023-12-31"), 60.0, 0.0, None, 7.0, 80.0, 90.0, 0.0),
    ]
    schema = (
        "stock_ticker string, report_date date, current_assets double, current_liabilities double, inventory double, "
        "cash_and_cash double, total_debt double, operating_income_ebit double, interest_expense double"
    )
    a, b = views.liquidity_ratios(spark.createDataFrame(rows, schema)).orderBy("stock_ticker").collect()
    assert a[2:] == (3.0, 2.5, 7.0, 80.0, 3.0)
    assert b[2:] == (None, None, 7.0, 80.0, None)


def test_reports_are_ranked_and_labelled_from_the_newest(spark):
    reports = income(spark, "annual", [{"stock_ticker": t, "report_date": day} for t, day in [
        ("A", "2021-12-31"), ("A", "2023-12-31"), ("A", "2022-12-31"), ("B", "2020-06-30"),
    ]])
    found = {(r.stock_ticker, r.report_date.year): (r.recency_rank, r.financial_year_label) for r in marts.report_recency_rank(reports).collect()}
    assert found == {("A", 2023): (1, "FY0 (Latest)"), ("A", 2022): (2, "FY-1"), ("A", 2021): (3, "FY-2"), ("B", 2020): (1, "FY0 (Latest)")}
