-- Per landed price load: fetch times, bars, tickers, universe tickers it missed and its trading-day span.
SELECT load_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(DISTINCT (ticker, date, fetched_at)) AS bars,
       count(DISTINCT ticker) AS tickers,
       (SELECT count(*) FROM universe_tickers)
         - count(DISTINCT ticker) FILTER (WHERE ticker IN (SELECT ticker FROM universe_tickers)) AS universe_missing,
       min(CAST(substr(date, 1, 10) AS DATE)) AS first_trade_date, max(CAST(substr(date, 1, 10) AS DATE)) AS last_trade_date
FROM price_bars
GROUP BY load_id
