-- Annual reports numbered from the newest, with fiscal-year labels.
SELECT stock_ticker, report_date, recency_rank,
       CASE WHEN recency_rank = 1 THEN 'FY0 (Latest)' ELSE 'FY-' || CAST(recency_rank - 1 AS VARCHAR) END AS financial_year_label
FROM (
    SELECT stock_ticker, report_date, row_number() OVER (PARTITION BY stock_ticker ORDER BY report_date DESC) AS recency_rank
    FROM stage_income_annual
)
