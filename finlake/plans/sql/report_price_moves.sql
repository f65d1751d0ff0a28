-- The nearest closes on both sides of each annual report date.
WITH closes AS (SELECT stock_ticker, measurement_date, close_price FROM stage_prices WHERE close_price IS NOT NULL)
SELECT r.stock_ticker, r.report_date, b.measurement_date AS date_before, b.close_price AS price_before,
  a.measurement_date AS date_after, a.close_price AS price_after,
  (a.close_price - b.close_price) / nullif(b.close_price, 0) AS change
FROM stage_income_annual r
ASOF LEFT JOIN closes b ON r.stock_ticker = b.stock_ticker AND r.report_date >= b.measurement_date
ASOF LEFT JOIN closes a ON r.stock_ticker = a.stock_ticker AND r.report_date < a.measurement_date
