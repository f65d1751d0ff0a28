-- Bars a monthly price load as of 2024-12-31 takes: trade dates from one month before to the as-of date.
SELECT ticker, date, open, high, low, close, volume, load_id, fetched_at, CAST(substr(date, 1, 10) AS DATE) AS trade_date
FROM price_bars
WHERE CAST(substr(date, 1, 10) AS DATE) BETWEEN DATE '2024-11-30' AND DATE '2024-12-31'
