-- Balances of each ticker's newest joined quarter.
SELECT stock_ticker, report_date AS latest_report_date, shares_outstanding, stockholders_equity, total_debt,
       total_assets, cash_and_cash, current_assets, current_liabilities
FROM align_quarterly_statements
WHERE recency_rank = 1
