-- Every value of each report's winning fetch, whatever the item.
SELECT statement, period, ticker, report_date, column_name, max(value) AS value, max(load_id) AS load_id
FROM statement_cells_current
WHERE value IS NOT NULL
GROUP BY statement, period, ticker, report_date, column_name
