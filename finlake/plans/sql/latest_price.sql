-- Each ticker's newest bar and its close.
SELECT stock_ticker, measurement_date AS latest_price_date, close_price AS current_price
FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_ticker ORDER BY measurement_date DESC) AS rn
    FROM stage_prices
)
WHERE rn = 1
