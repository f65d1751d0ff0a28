-- The earliest bar within seven days on or after each annual report date.
SELECT stock_ticker, report_date, measurement_date, close_price
FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_ticker, report_date ORDER BY measurement_date NULLS LAST) AS rn
    FROM price_band_matches
)
WHERE rn = 1
