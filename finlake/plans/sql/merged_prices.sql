-- Latest fetch per (ticker, trading day) of universe tickers; NaN prices become NULL.
SELECT ticker, trade_date, open, high, low, close, volume, load_id, fetched_at
FROM (
    SELECT
        ticker,
        CAST(substr(date, 1, 10) AS DATE) AS trade_date,
        CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
        CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
        CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
        CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
        volume,
        load_id,
        fetched_at,
        row_number() OVER (PARTITION BY ticker, substr(date, 1, 10) ORDER BY fetched_at DESC) AS rn
    FROM price_bars
    WHERE ticker IN (SELECT ticker FROM universe_tickers)
)
WHERE rn = 1
