-- Return, volatility and deepest fall over 1, 12 and 48 months, beside the sector's median return.
WITH bars AS (
    SELECT stock_ticker AS t, measurement_date AS d, close_price AS c, max(measurement_date) OVER (PARTITION BY stock_ticker) AS last_date
    FROM adjusted_prices
    WHERE close_price > 0
), periods AS (
    SELECT t, m.months, last_date, max(d) FILTER (WHERE d <= last_date - to_months(m.months)) AS start_date
    FROM bars, (VALUES (1), (12), (48)) m(months)
    GROUP BY t, m.months, last_date
), inside AS (
    SELECT p.t, p.months, b.d, b.c, b.c / lag(b.c) OVER w - 1 AS step, 1 - b.c / max(b.c) OVER w AS fall
    FROM periods p JOIN bars b ON b.t = p.t AND b.d >= p.start_date
    WINDOW w AS (PARTITION BY p.t, p.months ORDER BY b.d)
), figures AS (
    SELECT t, months, arg_max(c, d) / arg_min(c, d) - 1 AS price_return, stddev_samp(step) AS volatility, max(fall) AS max_drawdown
    FROM inside
    GROUP BY t, months
)
SELECT p.t AS stock_ticker, CAST(p.months AS BIGINT) AS months, s.sector, p.start_date, p.last_date,
       f.price_return, f.volatility, f.max_drawdown,
       median(f.price_return) OVER (PARTITION BY p.months, s.sector) AS sector_median_return
FROM periods p
LEFT JOIN figures f ON f.t = p.t AND f.months = p.months
LEFT JOIN stage_profile s ON s.stock_ticker = p.t
