-- Per landed statement load: fetch times, cells, reports, tickers and universe tickers it missed.
SELECT load_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(DISTINCT (ticker, statement, period, report_date, line_item, fetched_at)) AS cells,
       count(DISTINCT (ticker, statement, period, CAST(report_date AS DATE))) AS reports,
       count(DISTINCT ticker) AS tickers,
       (SELECT count(*) FROM universe_tickers)
         - count(DISTINCT ticker) FILTER (WHERE ticker IN (SELECT ticker FROM universe_tickers)) AS universe_missing
FROM statement_cells
GROUP BY load_id
