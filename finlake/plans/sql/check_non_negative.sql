-- Negative values that must not be negative.
SELECT 'annual_financials' AS table_name, 'shares_outstanding' AS column_name, stock_ticker, report_date, shares_outstanding AS value
FROM annual_financials WHERE shares_outstanding < 0
UNION ALL
SELECT 'ttm_snapshot', 'ttm_total_revenue', stock_ticker, latest_report_date, ttm_total_revenue FROM ttm_snapshot WHERE ttm_total_revenue < 0
UNION ALL
SELECT 'ttm_snapshot', 'shares_outstanding', stock_ticker, latest_report_date, shares_outstanding FROM ttm_snapshot WHERE shares_outstanding < 0
UNION ALL
SELECT 'ttm_snapshot', 'current_price', stock_ticker, latest_report_date, current_price FROM ttm_snapshot WHERE current_price < 0
