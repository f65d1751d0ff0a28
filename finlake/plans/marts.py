"""Published tables: valuation, history, growth, line items, liquidity and sector benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.functions.labels import fiscal_year_label
from finlake.functions.ratios import current_figures, heatmap_fractions, historical_figures, safe_divide, valuation_ratios
from finlake.functions.rounding import round_half_away
from finlake.operators.growth import period_growth
from finlake.operators.peers import attach_by_group, group_benchmarks
from finlake.operators.pivot import pivot_columns, unpivot_labelled
from finlake.operators.ranking import recency_rank
from finlake.plans.statements import SNAPSHOT_COLUMNS

KEY = "stock_ticker"

# Sector benchmarks beside each company: (output, ratio) medians and means.
BENCHMARK_MEDIANS = (
    ("sector_median_pe", "pe_ratio"),
    ("sector_median_ps", "ps_ratio"),
    ("sector_median_pcf", "pcf_ratio"),
)
BENCHMARK_MEANS = (
    ("sector_avg_gross_margin", "gross_margin"),
    ("sector_avg_net_margin", "net_profit_margin"),
    ("sector_avg_free_cash_flow_margin", "free_cash_flow_margin"),
    ("sector_avg_revenue_per_share", "revenue_per_share"),
    ("sector_avg_eps", "eps"),
    ("sector_avg_free_cash_flow_per_share", "free_cash_flow_per_share"),
    ("sector_avg_roe", "roe"),
    ("sector_avg_roa", "roa"),
    ("sector_avg_current_ratio", "current_ratio"),
    ("sector_avg_debt_to_equity", "debt_to_equity"),
    ("sector_avg_asset_turnover", "asset_turnover"),
    ("sector_avg_dividend_payout_ratio", "dividend_payout_ratio"),
    ("sector_avg_dividend_yield", "dividend_yield"),
)
BENCHMARK_COLUMNS = [o for o, _ in BENCHMARK_MEDIANS] + [o for o, _ in BENCHMARK_MEANS]


def _with_profile(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Left lookup of sector and employee count by ticker (one profile row per ticker)."""
    return df.join(profile.select(KEY, "sector", "employee_count"), KEY, "left")


def valuation_metrics(snapshot: DataFrame, profile: DataFrame) -> DataFrame:
    """Snapshot rows with market cap in billions, sector, employees and the sixteen ratios."""
    base = _with_profile(snapshot, profile)
    ratios = valuation_ratios(current_figures())
    return base.select(
        *SNAPSHOT_COLUMNS,
        (F.col("current_market_cap") / 1e9).alias("current_market_cap_billions"),
        "sector",
        "employee_count",
        *[expr.alias(name) for name, expr in ratios.items()],
    )


def sector_benchmarks(metrics: DataFrame) -> DataFrame:
    """Per sector (NULL sector being one group): company count, peer medians and means."""
    return group_benchmarks(metrics, "sector", BENCHMARK_MEDIANS, BENCHMARK_MEANS, count_name="companies")


def current_valuation(snapshot: DataFrame, profile: DataFrame) -> DataFrame:
    """Every company's current ratios beside its sector's medians and means (the company included)."""
    metrics = valuation_metrics(snapshot, profile)
    bench = sector_benchmarks(metrics).drop("companies")
    return attach_by_group(metrics, bench, "sector").select(*metrics.columns, *BENCHMARK_COLUMNS)


def historical_metrics(annual: DataFrame, profile: DataFrame) -> DataFrame:
    """Each annual report's ratios at its as-of price, with a fiscal-year label counted back."""
    base = _with_profile(annual, profile)
    ratios = {k: v for k, v in valuation_ratios(historical_figures()).items() if k != "eps"}
    out = base.select(
        *annual.columns,
        "sector",
        "employee_count",
        (F.col("historical_market_cap") / 1e9).alias("market_cap_billions"),
        *[expr.alias(name) for name, expr in ratios.items()],
    )
    out = recency_rank(out, [KEY], "report_date")
    return out.withColumn("financial_year_label", fiscal_year_label("recency_rank"))


# Chart labels of the snapshot's line items: (category, item label, snapshot column).
LINE_ITEMS = (
    ("Income Statement", "Total Revenue", "ttm_total_revenue"),
    ("Income Statement", "Gross Profit", "ttm_gross_profit"),
    ("Income Statement", "Operating Income (EBIT)", "ttm_operating_income_ebit"),
    ("Income Statement", "Operating Expenses", "ttm_operating_expenses"),
    ("Income Statement", "R&D Expenses", "ttm_rd_expenses"),
    ("Income Statement", "SG&A Expenses", "ttm_sga_expenses"),
    ("Income Statement", "Net Income", "ttm_net_income"),
    ("Income Statement", "EPS", "ttm_eps"),
    ("Income Statement", "Interest Expense", "ttm_interest_expense"),
    ("Balance Sheet", "Cash & Cash Equivalents", "cash_and_cash"),
    ("Balance Sheet", "Current Assets", "current_assets"),
    ("Balance Sheet", "Total Assets", "total_assets"),
    ("Balance Sheet", "Current Liabilities", "current_liabilities"),
    ("Balance Sheet", "Total Debt", "total_debt"),
    ("Balance Sheet", "Stockholders Equity", "stockholders_equity"),
    ("Cash Flow Statement", "Operating Cash Flow", "ttm_operating_cash_flow"),
    ("Cash Flow Statement", "Free Cash Flow", "ttm_free_cash_flow"),
    ("Cash Flow Statement", "Dividends Paid", "ttm_dividends_paid"),
    ("Market Data", "Current Price", "current_price"),
    ("Market Data", "Shares Outstanding", "shares_outstanding"),
    ("Market Data", "Market Cap", "current_market_cap"),
)


def ttm_line_items(snapshot: DataFrame) -> DataFrame:
    """21 labelled rows per snapshot row for charts; NULL amounts kept."""
    entries = [({"financial_category": cat, "financial_item": item}, F.col(col)) for cat, item, col in LINE_ITEMS]
    return unpivot_labelled(snapshot, [KEY, "latest_report_date"], entries, "amount")


# Balance-sheet line items pivoted for the donut charts: (item label, column).
BALANCE_ITEMS = (
    ("Cash & Cash Equivalents", "cash"),
    ("Current Assets", "current_assets"),
    ("Total Assets", "total_assets"),
    ("Total Debt", "total_debt"),
    ("Stockholders Equity", "stockholders_equity"),
)


def pivot_balance_items(line_items: DataFrame) -> DataFrame:
    """Five balance items per company as columns; a missing, NULL or negative amount counts as 0."""
    bs = line_items.filter(F.col("financial_category") == "Balance Sheet")
    return pivot_columns(bs, [KEY, "latest_report_date"], "financial_item", "amount", BALANCE_ITEMS, default=0.0)


def liquidity_capital_structure(line_items: DataFrame) -> DataFrame:
    """Six donut-chart rows per company, in billions: liquidity parts and financing parts.

    Each chart's three amounts add up to ``total_reference`` (total assets).
    """
    w = pivot_balance_items(line_items)
    c, a, t, d, e = (F.col(x) for x in ("cash", "current_assets", "total_assets", "total_debt", "stockholders_equity"))
    w = w.withColumn("total_reference", t / 1e9)
    liq, cap = "Liquidity Profile", "Capital Structure"
    entries = [
        ({"chart_type": liq, "component": "Cash & Equivalents"}, c / 1e9),
        ({"chart_type": liq, "component": "Current Assets (ex-Cash)"}, (a - c) / 1e9),
        ({"chart_type": liq, "component": "Non-Current Assets"}, (t - a) / 1e9),
        ({"chart_type": cap, "component": "Total Debt"}, d / 1e9),
        ({"chart_type": cap, "component": "Stockholders Equity"}, e / 1e9),
        ({"chart_type": cap, "component": "Other Liabilities"}, (t - (d + e)) / 1e9),
    ]
    long = unpivot_labelled(w, [KEY, "latest_report_date", "total_reference"], entries, "amount")
    return long.select(KEY, "latest_report_date", "chart_type", "component", "amount", "total_reference")


# Heatmap rows: (display order, metric label, metric type, median column, scale).
HEATMAP_METRICS = (
    (1, "Gross Margin", "quality", "gross_margin", 100.0),
    (2, "Net Margin", "quality", "net_margin", 100.0),
    (3, "FCF Margin", "quality", "fcf_margin", 100.0),
    (4, "ROE", "quality", "roe", 100.0),
    (5, "P/E Ratio", "valuation", "pe_ratio", 1.0),
    (6, "P/S Ratio", "valuation", "ps_ratio", 1.0),
    (7, "Current Ratio", "health", "current_ratio", 1.0),
    (8, "Debt/Equity", "health", "debt_to_equity", 1.0),
)


def sector_medians(snapshot: DataFrame, profile: DataFrame) -> DataFrame:
    """Exact interpolated medians of eight current metrics (fractions) per named sector."""
    named = profile.filter(F.col("sector").isNotNull()).select(KEY, "sector")
    base = snapshot.join(named, KEY)
    fractions = heatmap_fractions(current_figures())
    values = base.select("sector", *[expr.alias(name) for name, expr in fractions.items()])
    return group_benchmarks(values, "sector", [(name, name) for name in fractions])


def sector_heatmap(snapshot: DataFrame, profile: DataFrame) -> DataFrame:
    """Eight rows per named sector: medians of quality, valuation and health metrics, rounded to 2 places."""
    med = sector_medians(snapshot, profile)
    entries = [
        (
            {"display_order": order, "metric": label, "metric_type": kind},
            round_half_away(F.col(col) * scale, 2),
        )
        for order, label, kind, col, scale in HEATMAP_METRICS
    ]
    long = unpivot_labelled(med, ["sector"], entries, "value")
    return long.select("sector", "metric", "value", "metric_type", F.col("display_order").cast("bigint"))


GROWTH_MEASURES = (
    ("yoy_revenue_growth", "total_revenue"),
    ("yoy_net_income_growth", "net_income"),
    ("yoy_dividend_growth", "dividends_paid"),
)


def annual_period_growth(annual: DataFrame) -> DataFrame:
    """Each annual report's growth against the company's previous report, as fractions."""
    g = period_growth(annual, [KEY], "report_date", GROWTH_MEASURES)
    return g.select(KEY, "report_date", *[name for name, _ in GROWTH_MEASURES])


def yoy_growth(annual: DataFrame) -> DataFrame:
    """Three labelled growth rows (percent) per annual report that has a revenue growth rate.

    Ranks are given before rows without revenue growth are dropped.
    """
    g = period_growth(annual, [KEY], "report_date", GROWTH_MEASURES)
    g = recency_rank(g, [KEY], "report_date").filter(F.col("yoy_revenue_growth").isNotNull())
    g = g.withColumn("financial_year_label", fiscal_year_label("recency_rank"))
    entries = [
        ({"metric_name": "Revenue growth", "metric_order": 1}, F.col("yoy_revenue_growth") * 100),
        ({"metric_name": "Net income growth", "metric_order": 2}, F.col("yoy_net_income_growth") * 100),
        ({"metric_name": "Dividend growth", "metric_order": 3}, F.col("yoy_dividend_growth") * 100),
    ]
    long = unpivot_labelled(g, [KEY, "financial_year_label", "recency_rank"], entries, "growth_value")
    return long.select(
        KEY, "financial_year_label", "recency_rank", "metric_name", F.col("metric_order").cast("bigint"), "growth_value"
    )


def report_recency_rank(income_a: DataFrame) -> DataFrame:
    """Each company's annual reports numbered from the newest, with fiscal-year labels."""
    r = recency_rank(income_a.select(KEY, "report_date"), [KEY], "report_date")
    return r.withColumn("financial_year_label", fiscal_year_label("recency_rank"))


# Parts of a balance sheet: (chart, component, amount).
CAPITAL_PARTS = (
    ("Liquidity Profile", "Cash & Equivalents", "cash_and_cash"),
    ("Liquidity Profile", "Current Assets (ex-Cash)", "current_assets - cash_and_cash"),
    ("Liquidity Profile", "Non-Current Assets", "total_assets - current_assets"),
    ("Capital Structure", "Total Debt", "total_debt"),
    ("Capital Structure", "Stockholders Equity", "stockholders_equity"),
    ("Capital Structure", "Other Liabilities", "total_assets - (total_debt + stockholders_equity)"),
)


def capital_structure_history(annual: DataFrame) -> DataFrame:
    """How assets and financing are composed in every annual report, in billions and percent of assets.

    Negative parts stay negative; a missing balance leaves its components NULL.
    """
    parts = F.array(
        *(
            F.struct(F.lit(chart).alias("chart_type"), F.lit(name).alias("component"), F.expr(amount).alias("part"))
            for chart, name, amount in CAPITAL_PARTS
        )
    )
    reports = recency_rank(annual, [KEY], "report_date")
    return reports.select(
        KEY, "report_date", fiscal_year_label("recency_rank").alias("financial_year_label"), "total_assets", F.inline(parts)
    ).select(
        KEY,
        "report_date",
        "financial_year_label",
        "chart_type",
        "component",
        (F.col("part") / 1e9).alias("amount"),
        (safe_divide(F.col("part"), F.col("total_assets")) * 100).alias("percent_of_assets"),
    )
