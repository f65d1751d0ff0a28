-- One wide current income statement per report.
SELECT
    ticker, period, report_date,
    max(value) FILTER (WHERE column_name = 'total_revenue') AS total_revenue,
    max(value) FILTER (WHERE column_name = 'gross_profit') AS gross_profit,
    max(value) FILTER (WHERE column_name = 'operating_expense') AS operating_expense,
    max(value) FILTER (WHERE column_name = 'ebit') AS ebit,
    max(value) FILTER (WHERE column_name = 'net_income') AS net_income,
    max(value) FILTER (WHERE column_name = 'diluted_eps') AS diluted_eps,
    max(value) FILTER (WHERE column_name = 'interest_expense') AS interest_expense,
    max(value) FILTER (WHERE column_name = 'research_and_development') AS research_and_development,
    max(value) FILTER (WHERE column_name = 'selling_general_and_administration') AS selling_general_and_administration,
    max(load_id) AS load_id,
    max(fetched_at) AS fetched_at
FROM statement_cells_current
WHERE statement = 'income'
GROUP BY ticker, period, report_date
