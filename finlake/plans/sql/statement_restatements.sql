-- Value versions of report items landed with more than one value, in order of first appearance.
SELECT ticker, statement, period, report_date, column_name, version, value, first_fetched_at, last_fetched_at, fetches
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY ticker, statement, period, report_date, column_name) AS versions,
           row_number() OVER (PARTITION BY ticker, statement, period, report_date, column_name
                              ORDER BY first_fetched_at, value NULLS FIRST) AS version
    FROM (
        SELECT s.ticker, s.statement, s.period, CAST(s.report_date AS DATE) AS report_date, n.column_name,
               CASE WHEN isnan(s.value) THEN NULL ELSE s.value END AS value,
               min(s.fetched_at) AS first_fetched_at, max(s.fetched_at) AS last_fetched_at, count(DISTINCT s.fetched_at) AS fetches
        FROM statement_cells s
        JOIN line_item_names n ON n.line_item = s.line_item
        WHERE s.ticker IN (SELECT ticker FROM universe_tickers)
        GROUP BY ALL
    )
)
WHERE versions > 1
