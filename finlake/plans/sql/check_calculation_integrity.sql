-- Market caps off from shares times price by more than 0.01.
SELECT 'annual_financials' AS table_name, 'historical_market_cap' AS column_name, stock_ticker, report_date,
       historical_market_cap AS actual_value, shares_outstanding * close_price AS expected_value
FROM annual_financials WHERE abs(historical_market_cap - shares_outstanding * close_price) > 0.01
UNION ALL
SELECT 'ttm_snapshot', 'current_market_cap', stock_ticker, latest_report_date, current_market_cap, shares_outstanding * current_price
FROM ttm_snapshot WHERE abs(current_market_cap - shares_outstanding * current_price) > 0.01
