-- Merged bars on today's share basis: splits after both the trading day and the fetch are applied.
WITH chosen_splits AS (
    SELECT ticker, CAST(ex_date AS DATE) AS ex_date, arg_max(ratio, fetched_at) AS ratio
    FROM stock_splits
    WHERE ratio > 0 AND isfinite(ratio)
    GROUP BY ALL
), factors AS (
    SELECT m.ticker, m.trade_date, product(s.ratio) AS factor
    FROM merged_prices m
    JOIN chosen_splits s ON s.ticker = m.ticker AND s.ex_date > m.trade_date
         AND s.ex_date > CAST(m.fetched_at AT TIME ZONE 'UTC' AS DATE)
    GROUP BY ALL
)
SELECT m.ticker AS stock_ticker, m.trade_date AS measurement_date,
       m.open / coalesce(f.factor, 1) AS open_price, m.high / coalesce(f.factor, 1) AS high_price,
       m.low / coalesce(f.factor, 1) AS low_price, m.close / coalesce(f.factor, 1) AS close_price,
       m.volume * coalesce(f.factor, 1.0::DOUBLE) AS trading_volume, coalesce(f.factor, 1.0::DOUBLE) AS split_factor, m.load_id
FROM merged_prices m
LEFT JOIN factors f ON f.ticker = m.ticker AND f.trade_date = m.trade_date
