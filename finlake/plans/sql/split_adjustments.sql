-- Closes that one fetch changed against the fetch before it, by ratio; partial bars of the trading day itself don't count.
WITH fetches AS (
    SELECT ticker, CAST(left(date, 10) AS DATE) AS trade_date, fetched_at, max(close) AS close
    FROM price_bars
    WHERE close IS NOT NULL AND NOT isnan(close) AND ticker IN (SELECT ticker FROM universe_tickers)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(close) OVER w / nullif(close, 0) AS ratio, lag(fetched_at) OVER w AS earlier
    FROM fetches
    WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY fetched_at)
), rounded AS (
    SELECT *, sign(ratio) * floor(abs(ratio) * 1000 + 0.5) / 1000 + 0.0 AS split_ratio
    FROM steps
    WHERE CAST(earlier AT TIME ZONE 'UTC' AS DATE) > trade_date
)
SELECT ticker, split_ratio, count(*) AS days, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
       fetched_at AS adjusted_at
FROM rounded
WHERE split_ratio <> 1
GROUP BY ticker, split_ratio, fetched_at
