-- One wide current balance sheet per report.
SELECT
    ticker, period, report_date,
    max(value) FILTER (WHERE column_name = 'total_assets') AS total_assets,
    max(value) FILTER (WHERE column_name = 'current_assets') AS current_assets,
    max(value) FILTER (WHERE column_name = 'cash_and_cash_equivalents') AS cash_and_cash_equivalents,
    max(value) FILTER (WHERE column_name = 'inventory') AS inventory,
    max(value) FILTER (WHERE column_name = 'net_ppe') AS net_ppe,
    max(value) FILTER (WHERE column_name = 'goodwill') AS goodwill,
    max(value) FILTER (WHERE column_name = 'current_liabilities') AS current_liabilities,
    max(value) FILTER (WHERE column_name = 'total_debt') AS total_debt,
    max(value) FILTER (WHERE column_name = 'long_term_debt') AS long_term_debt,
    max(value) FILTER (WHERE column_name = 'net_debt') AS net_debt,
    max(value) FILTER (WHERE column_name = 'stockholders_equity') AS stockholders_equity,
    max(value) FILTER (WHERE column_name = 'retained_earnings') AS retained_earnings,
    max(value) FILTER (WHERE column_name = 'ordinary_shares_number') AS ordinary_shares_number,
    max(load_id) AS load_id,
    max(fetched_at) AS fetched_at
FROM statement_cells_current
WHERE statement = 'balance'
GROUP BY ticker, period, report_date
