-- Latest prices in the future or older than fourteen days at 2025-01-06.
SELECT stock_ticker, latest_price_date, CAST(date_diff('day', latest_price_date, DATE '2025-01-06') AS INTEGER) AS age_days
FROM ttm_snapshot
WHERE date_diff('day', latest_price_date, DATE '2025-01-06') < 0 OR date_diff('day', latest_price_date, DATE '2025-01-06') > 14
