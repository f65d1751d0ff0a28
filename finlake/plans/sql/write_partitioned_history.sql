-- Keys of the historical metrics with their report year.
SELECT stock_ticker, report_date, recency_rank, CAST(year(report_date) AS INTEGER) AS report_year
FROM historical_metrics
