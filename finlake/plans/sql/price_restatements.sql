-- Bars whose non-NULL close took more than one value across fetches.
SELECT ticker, trade_date, versions, first_close, final_close, first_close / nullif(final_close, 0) AS close_ratio,
       first_fetched_at, final_fetched_at
FROM (
    SELECT ticker, CAST(substr(date, 1, 10) AS DATE) AS trade_date,
           count(DISTINCT close) AS versions,
           arg_min(close, fetched_at) AS first_close,
           arg_max(close, fetched_at) AS final_close,
           min(fetched_at) AS first_fetched_at,
           max(fetched_at) AS final_fetched_at
    FROM price_bars
    WHERE ticker IN (SELECT ticker FROM universe_tickers) AND close IS NOT NULL AND NOT isnan(close)
    GROUP BY ALL
)
WHERE versions > 1
