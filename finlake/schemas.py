"""Column specifications of the landed, merged and staged tables.

Each statement spec lists ``(merged column, staged column)`` pairs in output
order.  The merged column is the snake_case form of the provider's line-item
label; the staged column is the warehouse's name for the measure.  A staged
statement row is dropped when its ``required`` measure is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

# Landing tables, one Parquet dataset each, resolved by name under a root.
LANDING_TABLES = ("price_bars", "statement_cells", "company_payloads", "ticker_list", "index_pages", "stock_splits")

STATEMENTS = ("income", "balance", "cash_flow")
PERIODS = ("annual", "quarterly")


@dataclass(frozen=True)
class StatementSpec:
    statement: str
    merged_name: str
    items: tuple[tuple[str, str], ...]
    required: str

    @property
    def merged_columns(self) -> list[str]:
        return [m for m, _ in self.items]

    @property
    def staged_columns(self) -> list[str]:
        return [s for _, s in self.items]


# Income statement: merged item name -> staged measure name.
INCOME = StatementSpec(
    "income",
    "income_statements_merged",
    (
        ("total_revenue", "total_revenue"),
        ("gross_profit", "gross_profit"),
        ("operating_expense", "operating_expenses"),
        ("ebit", "operating_income_ebit"),
        ("net_income", "net_income"),
        ("diluted_eps", "eps"),
        ("interest_expense", "interest_expense"),
        ("research_and_development", "rd_expenses"),
        ("selling_general_and_administration", "sga_expenses"),
    ),
    "total_revenue",
)

# Balance sheet: merged item name -> staged measure name.
BALANCE = StatementSpec(
    "balance",
    "balance_sheets_merged",
    (
        ("total_assets", "total_assets"),
        ("current_assets", "current_assets"),
        ("cash_and_cash_equivalents", "cash_and_cash"),
        ("inventory", "inventory"),
        ("net_ppe", "net_ppe"),
        ("goodwill", "goodwill"),
        ("current_liabilities", "current_liabilities"),
        ("total_debt", "total_debt"),
        ("long_term_debt", "long_term_debt"),
        ("net_debt", "net_debt"),
        ("stockholders_equity", "stockholders_equity"),
        ("retained_earnings", "retained_earnings"),
        ("ordinary_shares_number", "shares_outstanding"),
    ),
    "total_assets",
)

# Cash-flow statement: merged item name -> staged measure name.
CASH_FLOW = StatementSpec(
    "cash_flow",
    "cash_flows_merged",
    (
        ("operating_cash_flow", "operating_cash_flow"),
        ("investing_cash_flow", "investing_cash_flow"),
        ("financing_cash_flow", "financing_cash_flow"),
        ("free_cash_flow", "free_cash_flow"),
        ("capital_expenditure", "capex"),
        ("stock_based_compensation", "sbc"),
        ("depreciation_and_amortization", "depreciation_amortization"),
        ("cash_dividends_paid", "dividends_paid"),
        ("repurchase_of_capital_stock", "stock_buybacks"),
        ("issuance_of_debt", "debt_issued"),
        ("repayment_of_debt", "debt_repaid"),
    ),
    "operating_cash_flow",
)

SPECS = {spec.statement: spec for spec in (INCOME, BALANCE, CASH_FLOW)}

# Merged daily bars, one row per (ticker, trade_date).
MERGED_PRICE_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "load_id", "fetched_at"]

# Staged price table: merged column -> staged column.
PRICE_STAGING = (
    ("ticker", "stock_ticker"),
    ("trade_date", "measurement_date"),
    ("open", "open_price"),
    ("high", "high_price"),
    ("low", "low_price"),
    ("close", "close_price"),
    ("volume", "trading_volume"),
    ("load_id", "load_id"),
)

# Profile keys kept from a provider payload: JSON key -> profile column.
PROFILE_KEYS = (
    ("shortName", "short_name"),
    ("sector", "sector"),
    ("industry", "industry"),
    ("fullTimeEmployees", "full_time_employees"),
    ("longBusinessSummary", "long_business_summary"),
    ("city", "city"),
    ("country", "country"),
    ("marketCap", "market_cap"),
)

# Staged profile: profile column -> staged column.
PROFILE_STAGING = (
    ("ticker", "stock_ticker"),
    ("short_name", "company_name"),
    ("sector", "sector"),
    ("industry", "industry"),
    ("full_time_employees", "employee_count"),
    ("long_business_summary", "business_summary"),
    ("city", "city"),
    ("country", "country"),
    ("market_cap", "market_cap"),
    ("load_id", "load_id"),
)

# Universe-selection attributes: output column -> JSON key.
UNIVERSE_ATTRIBUTES = (
    ("displayName", "longName"),
    ("state", "state"),
    ("city", "city"),
    ("country", "country"),
    ("industry", "industry"),
    ("industryKey", "industryKey"),
    ("industryDisp", "industryDisplay"),
    ("sector", "sector"),
    ("sectorKey", "sectorKey"),
    ("sectorDisp", "sectorDisplay"),
)

# The JSON keys parsed from a payload, with their types.
PAYLOAD_SCHEMA = (
    "shortName string, longName string, sector string, sectorKey string, sectorDisplay string, "
    "industry string, industryKey string, industryDisplay string, fullTimeEmployees bigint, "
    "longBusinessSummary string, city string, state string, country string, marketCap double"
)

# Snapshot balances taken from the newest joined quarter, in output order.
LATEST_BALANCES = (
    "shares_outstanding",
    "stockholders_equity",
    "total_debt",
    "total_assets",
    "cash_and_cash",
    "current_assets",
    "current_liabilities",
)

# Flows summed over the trailing four joined quarters, in output order.
TTM_MEASURES = (
    "total_revenue",
    "gross_profit",
    "net_income",
    "operating_expenses",
    "operating_income_ebit",
    "interest_expense",
    "rd_expenses",
    "sga_expenses",
    "free_cash_flow",
    "operating_cash_flow",
    "dividends_paid",
    "eps",
)
