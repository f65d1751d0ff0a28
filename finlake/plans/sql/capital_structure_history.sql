-- Composition of assets and financing per annual report, signs kept.
WITH reports AS (
    SELECT *, row_number() OVER (PARTITION BY stock_ticker ORDER BY report_date DESC) AS age
    FROM align_annual_statements
), parts AS (
    SELECT *, 'Liquidity Profile' AS chart_type, 'Cash & Equivalents' AS component, cash_and_cash AS part FROM reports
    UNION ALL SELECT *, 'Liquidity Profile', 'Current Assets (ex-Cash)', current_assets - cash_and_cash FROM reports
    UNION ALL SELECT *, 'Liquidity Profile', 'Non-Current Assets', total_assets - current_assets FROM reports
    UNION ALL SELECT *, 'Capital Structure', 'Total Debt', total_debt FROM reports
    UNION ALL SELECT *, 'Capital Structure', 'Stockholders Equity', stockholders_equity FROM reports
    UNION ALL SELECT *, 'Capital Structure', 'Other Liabilities', total_assets - (total_debt + stockholders_equity) FROM reports
)
SELECT stock_ticker, report_date,
       CASE WHEN age = 1 THEN 'FY0 (Latest)' ELSE 'FY-' || CAST(age - 1 AS VARCHAR) END AS financial_year_label,
       chart_type, component, part / 1e9 AS amount, part / nullif(total_assets, 0) * 100 AS percent_of_assets
FROM parts
