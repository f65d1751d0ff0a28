-- 21 labelled line items per snapshot row.
SELECT s.stock_ticker, s.latest_report_date, u.financial_category, u.financial_item, u.amount
FROM ttm_snapshot s,
LATERAL (VALUES
    ('Income Statement', 'Total Revenue', s.ttm_total_revenue),
    ('Income Statement', 'Gross Profit', s.ttm_gross_profit),
    ('Income Statement', 'Operating Income (EBIT)', s.ttm_operating_income_ebit),
    ('Income Statement', 'Operating Expenses', s.ttm_operating_expenses),
    ('Income Statement', 'R&D Expenses', s.ttm_rd_expenses),
    ('Income Statement', 'SG&A Expenses', s.ttm_sga_expenses),
    ('Income Statement', 'Net Income', s.ttm_net_income),
    ('Income Statement', 'EPS', s.ttm_eps),
    ('Income Statement', 'Interest Expense', s.ttm_interest_expense),
    ('Balance Sheet', 'Cash & Cash Equivalents', s.cash_and_cash),
    ('Balance Sheet', 'Current Assets', s.current_assets),
    ('Balance Sheet', 'Total Assets', s.total_assets),
    ('Balance Sheet', 'Current Liabilities', s.current_liabilities),
    ('Balance Sheet', 'Total Debt', s.total_debt),
    ('Balance Sheet', 'Stockholders Equity', s.stockholders_equity),
    ('Cash Flow Statement', 'Operating Cash Flow', s.ttm_operating_cash_flow),
    ('Cash Flow Statement', 'Free Cash Flow', s.ttm_free_cash_flow),
    ('Cash Flow Statement', 'Dividends Paid', s.ttm_dividends_paid),
    ('Market Data', 'Current Price', s.current_price),
    ('Market Data', 'Shares Outstanding', s.shares_outstanding),
    ('Market Data', 'Market Cap', s.current_market_cap)
) AS u(financial_category, financial_item, amount)
