-- Cells of each report's winning (latest) fetch, universe tickers only, names normalised.
SELECT c.statement, c.ticker, c.period, c.report_date, c.column_name, c.value, c.load_id, c.fetched_at
FROM (
    SELECT
        s.statement, s.ticker, s.period,
        CAST(s.report_date AS DATE) AS report_date,
        n.column_name,
        CASE WHEN isnan(s.value) THEN NULL ELSE s.value END AS value,
        s.load_id, s.fetched_at,
        max(s.fetched_at) OVER (PARTITION BY s.statement, s.ticker, s.period, CAST(s.report_date AS DATE)) AS win
    FROM statement_cells s
    JOIN line_item_names n ON n.line_item = s.line_item
    WHERE s.ticker IN (SELECT ticker FROM universe_tickers)
) c
WHERE c.fetched_at = c.win
