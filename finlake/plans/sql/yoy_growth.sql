-- Three labelled growth rows (percent) per annual report with a revenue growth rate.
SELECT g.stock_ticker,
       CASE WHEN g.recency_rank = 1 THEN 'FY0 (Latest)' ELSE 'FY-' || CAST(g.recency_rank - 1 AS VARCHAR) END AS financial_year_label,
       g.recency_rank, u.metric_name, CAST(u.metric_order AS BIGINT) AS metric_order, u.growth_value
FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.stock_ticker ORDER BY p.report_date DESC) AS recency_rank
    FROM period_growth p
) g,
LATERAL (VALUES
    (1, 'Revenue growth', g.yoy_revenue_growth * 100),
    (2, 'Net income growth', g.yoy_net_income_growth * 100),
    (3, 'Dividend growth', g.yoy_dividend_growth * 100)
) AS u(metric_order, metric_name, growth_value)
WHERE g.yoy_revenue_growth IS NOT NULL
