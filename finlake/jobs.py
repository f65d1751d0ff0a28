"""One function per published table: ``(spark, root) -> DataFrame``.

``root`` is the folder holding the landing tables (``price_bars``,
``statement_cells``, ``company_payloads``, ``ticker_list``,
``index_pages``).  Each function reads what it needs from there and
returns a lazy DataFrame; nothing runs until the caller acts on it.

Parameters that a run fixes (evaluation dates, load mode) have defaults
equal to the published run's and can be passed explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.operators.asof import forward_dates
from finlake.plans import (
    audit,
    checks,
    ingest,
    known,
    marts,
    performance,
    refresh,
    splits,
    staging,
    statements,
    tables,
    universe,
    views,
    wide_statements,
)
from finlake.schemas import BALANCE, CASH_FLOW, INCOME, StatementSpec
from finlake.sources.landing import Landing
from finlake.sources.payloads import payload_rejects as _payload_rejects
from finlake.sources.universe import universe_tickers as _universe_tickers
from finlake.sources.universe import write_universe_csv
from finlake.session import fresh_dir, materialize

# Evaluation date of the published quality checks.
CHECKS_AS_OF = "2025-01-06"
# The published monthly price load: its as-of date and mode.
PRICE_LOAD_AS_OF = "2024-12-31"
PRICE_LOAD_BACKFILL = False
STATEMENT_LOAD_BACKFILL = False
# Universe size of the published selection.
UNIVERSE_SIZE = 50


@dataclass(frozen=True)
class Warehouse:
    """The warehouse's tables, built lazily from one landing root."""

    spark: SparkSession
    root: str

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.root)

    def universe(self) -> DataFrame:
        return _universe_tickers(self.landing.ticker_list)

    def merged_prices(self) -> DataFrame:
        return ingest.merged_prices(self.landing.price_bars, self.universe())

    def statements_merged(self, spec: StatementSpec) -> DataFrame:
        return ingest.statements_merged(self.landing.statement_cells, self.universe(), spec)

    def profile(self) -> DataFrame:
        return ingest.profile_dimension(self.landing.company_payloads, self.universe())

    def stage_prices(self) -> DataFrame:
        return staging.stage_prices(self.merged_prices())

    def stage_prices_at(self, wanted: DataFrame) -> DataFrame:
        """Staged bars for only the (stock_ticker, measurement_date) pairs in ``wanted``."""
        keys = wanted.select(F.col("stock_ticker").alias("ticker"), F.col("measurement_date").alias("trade_date"))
        return staging.stage_prices(ingest.merged_prices_at(self.landing.price_bars, self.universe(), keys))

    def latest_prices(self) -> DataFrame:
        """Staged bars of each ticker's newest trading day only (what the latest price needs)."""
        return staging.stage_prices(ingest.newest_prices(self.landing.price_bars, self.universe()))

    def report_window_prices(self, reports: DataFrame, days: int = 7) -> DataFrame:
        """Staged bars within ``days`` on or after each report date only (what the as-of price needs)."""
        return self.stage_prices_at(forward_dates(reports, "stock_ticker", "report_date", "measurement_date", days))

    def stage_profile(self) -> DataFrame:
        return materialize(staging.stage_profile(self.profile()))

    def staged(self, spec: StatementSpec, period: str) -> DataFrame:
        return staging.stage_statement(self.statements_merged(spec), spec, period)

    def annual_financials(self, shared: bool = True) -> DataFrame:
        """Annual financials; ``shared`` checkpoints them for plans that read them in several branches."""
        # Written once: candidate days, their prices and the result all come from these reports.
        reports = materialize(self.aligned_annual())
        df = statements.priced_reports(reports, self.report_window_prices(reports))
        return materialize(df) if shared else df

    def aligned_annual(self) -> DataFrame:
        return statements.align_annual_statements(*(self.staged(spec, "annual") for spec in (INCOME, BALANCE, CASH_FLOW)))

    def quarters(self) -> DataFrame:
        return statements.align_quarterly_statements(
            self.staged(INCOME, "quarterly"), self.staged(BALANCE, "quarterly"), self.staged(CASH_FLOW, "quarterly")
        )

    def ttm_snapshot(self, shared: bool = True) -> DataFrame:
        """The TTM snapshot; ``shared`` checkpoints it for plans that read it in several branches."""
        df = statements.ttm_snapshot(
            self.staged(INCOME, "quarterly"), self.staged(BALANCE, "quarterly"), self.staged(CASH_FLOW, "quarterly"), self.latest_prices()
        )
        return materialize(df) if shared else df

    def current_valuation(self) -> DataFrame:
        return marts.current_valuation(self.ttm_snapshot(), self.stage_profile())

    def historical_metrics(self) -> DataFrame:
        return marts.historical_metrics(self.annual_financials(shared=False), self.stage_profile())

    def ttm_line_items(self) -> DataFrame:
        return marts.ttm_line_items(self.ttm_snapshot(shared=False))

    def sector_heatmap(self) -> DataFrame:
        return marts.sector_heatmap(self.ttm_snapshot(), self.stage_profile())

    def yoy_growth(self) -> DataFrame:
        return marts.yoy_growth(self.annual_financials(shared=False))

    def universe_attributes(self) -> DataFrame:
        return ingest.universe_attributes(self.landing.company_payloads)

    def constituents(self) -> DataFrame:
        return universe.constituents_from_html(self.landing.index_pages)


# Ingestion and merges.


def universe_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised symbols of the universe file."""
    return Warehouse(spark, root).universe()


def merged_prices(spark: SparkSession, root: str) -> DataFrame:
    """Current daily bars per (ticker, trade_date), latest fetch winning."""
    return Warehouse(spark, root).merged_prices()


def profile_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Company profiles from the latest profile load."""
    return Warehouse(spark, root).profile()


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed profile payloads that are missing or malformed."""
    return _payload_rejects(Landing(spark, root).company_payloads)


def line_item_names(spark: SparkSession, root: str) -> DataFrame:
    """Landed line-item labels and their snake_case column names."""
    return ingest.line_item_names(Landing(spark, root).statement_cells)


def income_statements_merged(spark: SparkSession, root: str) -> DataFrame:
    """Current wide income statements per (ticker, period, report_date)."""
    return Warehouse(spark, root).statements_merged(INCOME)


def balance_sheets_merged(spark: SparkSession, root: str) -> DataFrame:
    """Current wide balance sheets per (ticker, period, report_date)."""
    return Warehouse(spark, root).statements_merged(BALANCE)


def cash_flows_merged(spark: SparkSession, root: str) -> DataFrame:
    """Current wide cash-flow statements per (ticker, period, report_date)."""
    return Warehouse(spark, root).statements_merged(CASH_FLOW)


def statement_schema_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the evolving statement tables with their fill counts."""
    w = Warehouse(spark, root)
    return ingest.statement_schema_catalog(w.landing.statement_cells, w.universe())


def price_load_window(spark: SparkSession, root: str, as_of: str = PRICE_LOAD_AS_OF, backfill: bool = PRICE_LOAD_BACKFILL) -> DataFrame:
    """Landed bars one price load takes."""
    return ingest.price_load_window(Landing(spark, root).price_bars, as_of, backfill)


def statement_load_window(spark: SparkSession, root: str, backfill: bool = STATEMENT_LOAD_BACKFILL) -> DataFrame:
    """Statement cells one load takes."""
    return ingest.statement_load_window(Landing(spark, root).statement_cells, backfill)


# Staging.


def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stage_prices()


def stage_profile(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stage_profile()


def stage_income_annual(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged(INCOME, "annual")


def stage_income_quarterly(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged(INCOME, "quarterly")


def stage_balance_annual(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged(BALANCE, "annual")


def stage_balance_quarterly(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged(BALANCE, "quarterly")


def stage_cash_flow_annual(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged(CASH_FLOW, "annual")


def stage_cash_flow_quarterly(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged(CASH_FLOW, "quarterly")


# Statements, prices and snapshots.


def align_annual_statements(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).aligned_annual()


def align_quarterly_statements(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).quarters()


def price_band_matches(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    income = w.staged(INCOME, "annual")
    return statements.price_band_matches(income, w.report_window_prices(income))


def asof_report_price(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    income = w.staged(INCOME, "annual")
    return statements.asof_report_price(income, w.report_window_prices(income))


def ttm_sums(spark: SparkSession, root: str) -> DataFrame:
    return statements.ttm_sums(Warehouse(spark, root).quarters())


def latest_balance(spark: SparkSession, root: str) -> DataFrame:
    return statements.latest_balance(Warehouse(spark, root).quarters())


def latest_price(spark: SparkSession, root: str) -> DataFrame:
    return statements.latest_price(Warehouse(spark, root).latest_prices())


def report_recency_rank(spark: SparkSession, root: str) -> DataFrame:
    return marts.report_recency_rank(Warehouse(spark, root).staged(INCOME, "annual"))


def annual_financials(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).annual_financials(shared=False)


def ttm_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).ttm_snapshot(shared=False)


def period_growth(spark: SparkSession, root: str) -> DataFrame:
    return marts.annual_period_growth(Warehouse(spark, root).annual_financials(shared=False))


# Marts.


def current_valuation(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).current_valuation()


def sector_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return marts.sector_benchmarks(marts.valuation_metrics(w.ttm_snapshot(), w.stage_profile()))


def historical_metrics(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).historical_metrics()


def ttm_line_items(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).ttm_line_items()


def pivot_balance_items(spark: SparkSession, root: str) -> DataFrame:
    return marts.pivot_balance_items(Warehouse(spark, root).ttm_line_items())


def liquidity_capital_structure(spark: SparkSession, root: str) -> DataFrame:
    return marts.liquidity_capital_structure(Warehouse(spark, root).ttm_line_items())


def sector_medians(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return marts.sector_medians(w.ttm_snapshot(), w.stage_profile())


def sector_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).sector_heatmap()


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).yoy_growth()


# Data quality.


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return checks.non_negative(w.annual_financials(), w.ttm_snapshot())


def check_calculation_integrity(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return checks.calculation_integrity(w.annual_financials(shared=False), w.ttm_snapshot(shared=False))


def check_max_date_gap(spark: SparkSession, root: str) -> DataFrame:
    return checks.max_date_gap(Warehouse(spark, root).annual_financials(shared=False))


def check_is_recent(spark: SparkSession, root: str, as_of: str = CHECKS_AS_OF) -> DataFrame:
    return checks.is_recent(Warehouse(spark, root).ttm_snapshot(shared=False), as_of)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.not_null(Warehouse(spark, root).ttm_snapshot())


def quality_report(spark: SparkSession, root: str, as_of: str = CHECKS_AS_OF) -> DataFrame:
    w = Warehouse(spark, root)
    return checks.quality_report(w.annual_financials(shared=False), w.ttm_snapshot(shared=False), as_of)


# Universe discovery.


def constituents_from_html(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).constituents()


def universe_attributes(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).universe_attributes()


def dedupe_by_display_name(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return universe.dedupe_by_display_name(w.constituents(), w.universe_attributes())


def top_by_market_cap(spark: SparkSession, root: str, k: int = UNIVERSE_SIZE) -> DataFrame:
    w = Warehouse(spark, root)
    return universe.top_by_market_cap(universe.dedupe_by_display_name(w.constituents(), w.universe_attributes()), k)


def select_universe(spark: SparkSession, root: str, k: int = UNIVERSE_SIZE, out: str | None = None) -> DataFrame:
    """The discovered universe, written as the ticker file (a CSV folder with a header row).

    ``out`` defaults to a new folder under the session's output root.  A
    payload that is missing or malformed only drops that company.
    """
    w = Warehouse(spark, root)
    deduped = universe.dedupe_by_display_name(w.constituents(), w.universe_attributes())
    top = materialize(universe.top_by_market_cap(deduped, k))
    top.orderBy("cap_rank").show(10)
    selection = top.select(*universe.ATTRIBUTE_COLUMNS)
    write_universe_csv(selection, out or fresh_dir(spark, "universe"))
    return selection


# Dashboard views.


def company_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return views.company_scorecard(Warehouse(spark, root).current_valuation())


def company_trend(spark: SparkSession, root: str) -> DataFrame:
    return views.company_trend(Warehouse(spark, root).historical_metrics())


def growth_matrix(spark: SparkSession, root: str) -> DataFrame:
    return views.growth_matrix(Warehouse(spark, root).yoy_growth())


def company_screener(spark: SparkSession, root: str) -> DataFrame:
    # Written once: the sector medians and the rows themselves both read it.
    return views.company_screener(materialize(Warehouse(spark, root).current_valuation()))


def sector_matrix(spark: SparkSession, root: str) -> DataFrame:
    return views.sector_matrix(Warehouse(spark, root).sector_heatmap())


def liquidity_ratios(spark: SparkSession, root: str) -> DataFrame:
    return views.liquidity_ratios(Warehouse(spark, root).annual_financials(shared=False))


# Written tables and the whole refresh.  Each writes under a new folder of
# the session's output root (see finlake.session.output_root) and returns
# what was written, read back from the files.


def write_partitioned_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write staged prices partitioned by month of trading day; return the table as read back."""
    out = out or fresh_dir(spark, "stage-prices")
    tables.write_prices_by_month(Warehouse(spark, root).stage_prices(), out)
    return tables.read_prices_by_month(spark, out).select(
        "stock_ticker", "measurement_date", "open_price", "high_price", "low_price", "close_price",
        "trading_volume", "load_id", tables.PRICE_PARTITION,
    )


def write_partitioned_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write historical metrics partitioned by year of report date; return its keys and partition as read back."""
    out = out or fresh_dir(spark, "historical-metrics")
    # Range partitioning reads its input twice, so the metrics are computed first.
    tables.write_history_by_year(materialize(Warehouse(spark, root).historical_metrics()), out)
    return tables.read_history_by_year(spark, out).select("stock_ticker", "report_date", "recency_rank", tables.HISTORY_PARTITION)


def backfill_refresh(spark: SparkSession, root: str, as_of: str = CHECKS_AS_OF, out: str | None = None) -> DataFrame:
    """Run the whole refresh over every landed row; return each written table's row count."""
    out = out or fresh_dir(spark, "refresh")
    return refresh.backfill_refresh(spark, refresh.Landed.from_root(spark, root), out, as_of)


def full_statement_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the six wide statement tables with every landed item; return their values as read back."""
    out = out or fresh_dir(spark, "statements")
    w = Warehouse(spark, root)
    wide_statements.write_load(w.landing.statement_cells, w.universe(), out)
    return wide_statements.statement_values(spark, [out])


# Audit of restated landed data.


def statement_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Value versions of statement items that the provider restated."""
    w = Warehouse(spark, root)
    return audit.statement_restatements(w.landing.statement_cells, w.universe())


def price_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars whose close changed between fetches."""
    w = Warehouse(spark, root)
    return audit.price_restatements(w.landing.price_bars, w.universe())


def split_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Stock splits seen as re-fetches that adjusted a ticker's price history by one ratio."""
    w = Warehouse(spark, root)
    return audit.split_adjustments(w.landing.price_bars, w.universe())


def price_load_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per landed price load: its fetch times, bars, tickers, trading-day span and missed universe tickers."""
    w = Warehouse(spark, root)
    return audit.price_load_coverage(w.landing.price_bars, w.universe())


def statement_load_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per landed statement load: its fetch times, cells, reports, tickers and missed universe tickers."""
    w = Warehouse(spark, root)
    return audit.statement_load_coverage(w.landing.statement_cells, w.universe())


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every daily bar on today's share basis, comparable across stock splits."""
    warehouse = Warehouse(spark, root)
    return splits.adjusted_prices(warehouse.merged_prices(), warehouse.landing.stock_splits)


def capital_structure_history(spark: SparkSession, root: str) -> DataFrame:
    """Composition of each company's assets and financing over its annual reports."""
    return marts.capital_structure_history(Warehouse(spark, root).aligned_annual())


def company_health_review(spark: SparkSession, root: str) -> DataFrame:
    """Each company's current ratios against its sector and its own last four years."""
    warehouse = Warehouse(spark, root)
    profile = warehouse.stage_profile()
    scorecard = views.company_scorecard(marts.current_valuation(warehouse.ttm_snapshot(), profile))
    return views.company_health_review(scorecard, marts.historical_metrics(warehouse.annual_financials(shared=False), profile))


def daily_valuation_history(spark: SparkSession, root: str) -> DataFrame:
    """Every company valued on every trading day from its latest annual report."""
    w = Warehouse(spark, root)
    return performance.daily_valuation_history(
        adjusted_prices(spark, root), w.aligned_annual(), w.statements_merged(INCOME), w.landing.stock_splits
    )


def price_performance(spark: SparkSession, root: str) -> DataFrame:
    """Return, volatility and deepest fall of each share over 1, 12 and 48 months, beside its sector's median return."""
    return performance.price_performance(adjusted_prices(spark, root), Warehouse(spark, root).stage_profile())


def valuation_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Every company valued at each month end from only the data fetched by then."""
    landing, universe = Landing(spark, root), Warehouse(spark, root).universe()
    return known.valuation_as_known(landing.price_bars, landing.statement_cells, landing.company_payloads, universe)


def report_price_moves(spark: SparkSession, root: str) -> DataFrame:
    """How each share price moved across its annual report dates, by the nearest closes on both sides."""
    w = Warehouse(spark, root)
    return performance.report_price_moves(w.staged(INCOME, "annual"), w.stage_prices())
