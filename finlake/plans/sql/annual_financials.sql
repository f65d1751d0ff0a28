-- Aligned annual statements with the as-of price and market cap.
SELECT a.*, p.measurement_date, p.close_price, a.shares_outstanding * p.close_price AS historical_market_cap
FROM align_annual_statements a
LEFT JOIN asof_report_price p ON p.stock_ticker = a.stock_ticker AND p.report_date = a.report_date
