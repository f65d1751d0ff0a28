"""Tables behind the dashboard's charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.functions.ratios import safe_divide
from finlake.operators.peers import attach_by_group, group_benchmarks

KEY = "stock_ticker"

# Scorecard rows: (ratio, its sector benchmark, True when lower is better).
SCORECARD = (
    ("pe_ratio", "sector_median_pe", True),
    ("ps_ratio", "sector_median_ps", True),
    ("gross_margin", "sector_avg_gross_margin", False),
    ("net_profit_margin", "sector_avg_net_margin", False),
    ("free_cash_flow_margin", "sector_avg_free_cash_flow_margin", False),
    ("roe", "sector_avg_roe", False),
    ("current_ratio", "sector_avg_current_ratio", False),
    ("debt_to_equity", "sector_avg_debt_to_equity", False),
    ("asset_turnover", "sector_avg_asset_turnover", False),
)


def _only(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    return df if values is None else df.filter(F.col(column).isin(list(values)))


def company_scorecard(valuation: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """Nine ratios per company against its sector benchmark, with delta and direction."""
    v = _only(valuation, KEY, tickers)
    long = v.select(
        KEY,
        "sector",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(metric).alias("metric"),
                        F.col(metric).alias("value"),
                        F.col(bench).alias("benchmark"),
                        F.lit(lower).alias("lower_is_better"),
                    )
                    for metric, bench, lower in SCORECARD
                ]
            )
        ),
    )
    delta = F.col("value") - F.col("benchmark")
    good = F.when(F.col("lower_is_better"), F.col("delta") < 0).otherwise(F.col("delta") > 0)
    bad = F.when(F.col("lower_is_better"), F.col("delta") > 0).otherwise(F.col("delta") < 0)
    direction = F.when(good, "better").when(bad, "worse").when(F.col("delta") == 0, "equal")
    return long.withColumn("delta", delta).select(KEY, "sector", "metric", "value", "benchmark", "delta", direction.alias("direction"))


def company_trend(history: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """Per-share and margin trend over each company's latest four fiscal years."""
    h = _only(history, KEY, tickers).filter(F.col("recency_rank").between(1, 4))
    return h.select(
        KEY, "report_date", "recency_rank", "financial_year_label",
        "revenue_per_share", "net_profit_margin", "eps", "free_cash_flow_per_share",
    )


# Growth-matrix columns: (column, fiscal-year label).
GROWTH_YEARS = (("fy0", "FY0 (Latest)"), ("fy_1", "FY-1"), ("fy_2", "FY-2"), ("fy_3", "FY-3"))


def growth_matrix(growth: DataFrame) -> DataFrame:
    """Growth metrics as rows and the latest four fiscal years as columns."""
    label = F.col("financial_year_label")
    return growth.groupBy(KEY, "metric_order").agg(
        F.max("metric_name").alias("metric_name"),
        *[F.max(F.when(label == fy, F.col("growth_value"))).alias(col) for col, fy in GROWTH_YEARS],
    )


def company_screener(valuation: DataFrame, sectors: Sequence[str] | None = None) -> DataFrame:
    """P/E against net margin per company, placed in a quadrant by its sector's medians."""
    med = group_benchmarks(valuation, "sector", [("sector_median_net_margin", "net_profit_margin")])
    base = valuation.select(KEY, "sector", "pe_ratio", "net_profit_margin", "current_market_cap_billions", "sector_median_pe")
    out = _only(attach_by_group(base, med, "sector"), "sector", sectors)
    pe, nm = F.col("pe_ratio"), F.col("net_profit_margin")
    mpe, mnm = F.col("sector_median_pe"), F.col("sector_median_net_margin")
    known = pe.isNotNull() & nm.isNotNull() & mpe.isNotNull() & mnm.isNotNull()
    cheap = F.when(pe <= mpe, "cheap").otherwise("expensive")
    profit = F.when(nm >= mnm, "profitable").otherwise("unprofitable")
    quadrant = F.when(known, F.concat(cheap, F.lit("_"), profit))
    return out.select(*base.columns, "sector_median_net_margin", quadrant.alias("quadrant"))


# Sector-matrix columns: (column, heatmap metric label).
SECTOR_MATRIX = (
    ("gross_margin", "Gross Margin"),
    ("net_margin", "Net Margin"),
    ("fcf_margin", "FCF Margin"),
    ("roe", "ROE"),
    ("pe_ratio", "P/E Ratio"),
    ("ps_ratio", "P/S Ratio"),
    ("current_ratio", "Current Ratio"),
    ("debt_to_equity", "Debt/Equity"),
)


def sector_matrix(heatmap: DataFrame) -> DataFrame:
    """The heatmap with sectors as rows and its eight metrics as columns."""
    m = F.col("metric")
    return heatmap.groupBy("sector").agg(*[F.max(F.when(m == label, F.col("value"))).alias(col) for col, label in SECTOR_MATRIX])


def liquidity_ratios(annual: DataFrame) -> DataFrame:
    """Current and quick ratios, cash, debt and interest coverage per annual report."""
    ca, cl = F.col("current_assets"), F.col("current_liabilities")
    return annual.select(
        KEY,
        "report_date",
        safe_divide(ca, cl).alias("current_ratio"),
        safe_divide(ca - F.col("inventory"), cl).alias("quick_ratio"),
        "cash_and_cash",
        "total_debt",
        safe_divide(F.col("operating_income_ebit"), F.col("interest_expense")).alias("interest_coverage"),
    )



def _compared(value: Column, other: Column, lower_is_better: Column) -> Column:
    """``better``, ``worse`` or ``equal`` (up to rounding); NULL if either side is."""
    close = F.abs(value - other) < 1e-9 * F.greatest(F.abs(value), F.abs(other))
    return (
        F.when(value.isNull() | other.isNull(), None)
        .when((value == other) | close, "equal")
        .when((value < other) == lower_is_better, "better")
        .otherwise("worse")
    )


def company_health_review(scorecard: DataFrame, history: DataFrame, years: int = 4) -> DataFrame:
    """Each scorecard ratio beside the company's own last ``years`` annual reports, and its trend over them."""
    metrics = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("past")) for m, _, _ in SCORECARD))
    past = history.where(F.col("recency_rank") <= years).select(KEY, "report_date", F.inline(metrics))
    past = past.where("past is not null").groupBy(KEY, "metric").agg(
        F.avg("past").alias("history_mean"),
        F.min_by("past", "report_date").alias("history_oldest"),
        F.max_by("past", "report_date").alias("history_newest"),
        F.count("*").alias("reports"),
    )
    lower = F.col("metric").isin([metric for metric, _, lower_is_better in SCORECARD if lower_is_better])
    trend = _compared(F.col("history_newest"), F.col("history_oldest"), lower)
    return scorecard.join(past, [KEY, "metric"], "left").select(
        KEY,
        "sector",
        "metric",
        "value",
        F.col("benchmark").alias("sector_benchmark"),
        F.col("direction").alias("versus_sector"),
        "history_mean",
        _compared(F.col("value"), F.col("history_mean"), lower).alias("versus_history"),
        "history_oldest",
        "history_newest",
        F.when(F.col("reports") >= 2, trend).alias("trend"),
    )
