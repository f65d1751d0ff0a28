-- Growth metrics as rows, the latest four fiscal years as columns.
SELECT stock_ticker, metric_order, max(metric_name) AS metric_name,
       max(growth_value) FILTER (WHERE financial_year_label = 'FY0 (Latest)') AS fy0,
       max(growth_value) FILTER (WHERE financial_year_label = 'FY-1') AS fy_1,
       max(growth_value) FILTER (WHERE financial_year_label = 'FY-2') AS fy_2,
       max(growth_value) FILTER (WHERE financial_year_label = 'FY-3') AS fy_3
FROM yoy_growth
GROUP BY stock_ticker, metric_order
