-- Every normalised item landed per statement and period, with how many current reports fill it.
SELECT i.statement, i.period, i.column_name, coalesce(f.reports, 0) AS reports
FROM (
    SELECT DISTINCT s.statement, s.period, n.column_name
    FROM statement_cells s JOIN line_item_names n ON n.line_item = s.line_item
    WHERE s.ticker IN (SELECT ticker FROM universe_tickers)
) i
LEFT JOIN (
    SELECT statement, period, column_name, count(DISTINCT (ticker, report_date)) AS reports
    FROM statement_cells_current
    WHERE value IS NOT NULL
    GROUP BY statement, period, column_name
) f ON f.statement = i.statement AND f.period = i.period AND f.column_name = i.column_name
