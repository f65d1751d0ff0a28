-- Cells of the newest report date of each fetched matrix.
SELECT ticker, statement, period, report_date, line_item, value, load_id, fetched_at
FROM (
    SELECT *, max(report_date) OVER (PARTITION BY ticker, statement, period, fetched_at) AS newest
    FROM statement_cells
)
WHERE report_date = newest
