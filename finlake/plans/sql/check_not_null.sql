-- Snapshot rows missing a market cap, share count or price date.
SELECT 'ttm_snapshot' AS table_name, 'current_market_cap' AS column_name, stock_ticker, latest_report_date AS report_date
FROM ttm_snapshot WHERE current_market_cap IS NULL
UNION ALL
SELECT 'ttm_snapshot', 'shares_outstanding', stock_ticker, latest_report_date FROM ttm_snapshot WHERE shares_outstanding IS NULL
UNION ALL
SELECT 'ttm_snapshot', 'latest_price_date', stock_ticker, latest_report_date FROM ttm_snapshot WHERE latest_price_date IS NULL
