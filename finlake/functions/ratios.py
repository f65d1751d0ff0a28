"""Financial ratios, each defined once.

Every division is ``safe_divide``: a zero or NULL divisor gives NULL.  The
nesting is kept as written (for example P/S is price over revenue per share),
because it decides which results are NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b``, NULL when ``b`` is 0 or either side is NULL."""
    return F.try_divide(a, b)


def _pct(x: Column) -> Column:
    return x * 100


@dataclass(frozen=True)
class Figures:
    """The figures a ratio is computed from, as columns.

    The current binding uses trailing-twelve-month flows, the newest balance
    and the latest price; the historical binding uses one annual report and
    its as-of price.
    """

    price: Column
    eps: Column
    revenue: Column
    gross_profit: Column
    net_income: Column
    free_cash_flow: Column
    operating_cash_flow: Column
    dividends: Column
    shares: Column
    equity: Column
    total_assets: Column
    current_assets: Column
    current_liabilities: Column
    total_debt: Column


def valuation_ratios(f: Figures) -> dict[str, Column]:
    """The sixteen valuation, profitability and health ratios, in output order."""
    d = safe_divide
    return {
        "pe_ratio": d(f.price, f.eps),
        "ps_ratio": d(f.price, d(f.revenue, f.shares)),
        "pcf_ratio": d(f.price, d(f.operating_cash_flow, f.shares)),
        "gross_margin": _pct(d(f.gross_profit, f.revenue)),
        "net_profit_margin": _pct(d(f.net_income, f.revenue)),
        "free_cash_flow_margin": _pct(d(f.free_cash_flow, f.revenue)),
        "revenue_per_share": d(f.revenue, f.shares),
        "eps": f.eps,
        "free_cash_flow_per_share": d(f.free_cash_flow, f.shares),
        "roe": _pct(d(f.net_income, f.equity)),
        "roa": _pct(d(f.net_income, f.total_assets)),
        "current_ratio": d(f.current_assets, f.current_liabilities),
        "debt_to_equity": d(f.total_debt, f.equity),
        "asset_turnover": d(f.revenue, f.total_assets),
        "dividend_payout_ratio": _pct(d(f.dividends, f.net_income)),
        "dividend_yield": _pct(d(d(f.dividends, f.shares), f.price)),
    }


def heatmap_fractions(f: Figures) -> dict[str, Column]:
    """The eight per-company values behind the sector heatmap, as fractions."""
    d = safe_divide
    return {
        "gross_margin": d(f.gross_profit, f.revenue),
        "net_margin": d(f.net_income, f.revenue),
        "fcf_margin": d(f.free_cash_flow, f.revenue),
        "roe": d(f.net_income, f.equity),
        "pe_ratio": d(f.price, f.eps),
        "ps_ratio": d(f.price, d(f.revenue, f.shares)),
        "current_ratio": d(f.current_assets, f.current_liabilities),
        "debt_to_equity": d(f.total_debt, f.equity),
    }


def current_figures() -> Figures:
    """Bind the ratios to a TTM snapshot row."""
    c = F.col
    return Figures(
        price=c("current_price"),
        eps=c("ttm_eps"),
        revenue=c("ttm_total_revenue"),
        gross_profit=c("ttm_gross_profit"),
        net_income=c("ttm_net_income"),
        free_cash_flow=c("ttm_free_cash_flow"),
        operating_cash_flow=c("ttm_operating_cash_flow"),
        dividends=c("ttm_dividends_paid"),
        shares=c("shares_outstanding"),
        equity=c("stockholders_equity"),
        total_assets=c("total_assets"),
        current_assets=c("current_assets"),
        current_liabilities=c("current_liabilities"),
        total_debt=c("total_debt"),
    )


def historical_figures() -> Figures:
    """Bind the ratios to an annual report row and its as-of price."""
    c = F.col
    return Figures(
        price=c("close_price"),
        eps=c("eps"),
        revenue=c("total_revenue"),
        gross_profit=c("gross_profit"),
        net_income=c("net_income"),
        free_cash_flow=c("free_cash_flow"),
        operating_cash_flow=c("operating_cash_flow"),
        dividends=c("dividends_paid"),
        shares=c("shares_outstanding"),
        equity=c("stockholders_equity"),
        total_assets=c("total_assets"),
        current_assets=c("current_assets"),
        current_liabilities=c("current_liabilities"),
        total_debt=c("total_debt"),
    )
