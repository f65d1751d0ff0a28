-- Row count of every table the backfill refresh writes.
SELECT 'stage_prices' AS table_name, (SELECT count(*) FROM stage_prices) AS row_count
UNION ALL
SELECT 'stage_profile' AS table_name, (SELECT count(*) FROM stage_profile) AS row_count
UNION ALL
SELECT 'stage_income_annual' AS table_name, (SELECT count(*) FROM stage_income_annual) AS row_count
UNION ALL
SELECT 'stage_income_quarterly' AS table_name, (SELECT count(*) FROM stage_income_quarterly) AS row_count
UNION ALL
SELECT 'stage_balance_annual' AS table_name, (SELECT count(*) FROM stage_balance_annual) AS row_count
UNION ALL
SELECT 'stage_balance_quarterly' AS table_name, (SELECT count(*) FROM stage_balance_quarterly) AS row_count
UNION ALL
SELECT 'stage_cash_flow_annual' AS table_name, (SELECT count(*) FROM stage_cash_flow_annual) AS row_count
UNION ALL
SELECT 'stage_cash_flow_quarterly' AS table_name, (SELECT count(*) FROM stage_cash_flow_quarterly) AS row_count
UNION ALL
SELECT 'annual_financials' AS table_name, (SELECT count(*) FROM annual_financials) AS row_count
UNION ALL
SELECT 'ttm_snapshot' AS table_name, (SELECT count(*) FROM ttm_snapshot) AS row_count
UNION ALL
SELECT 'ttm_line_items' AS table_name, (SELECT count(*) FROM ttm_line_items) AS row_count
UNION ALL
SELECT 'current_valuation' AS table_name, (SELECT count(*) FROM current_valuation) AS row_count
UNION ALL
SELECT 'historical_metrics' AS table_name, (SELECT count(*) FROM historical_metrics) AS row_count
UNION ALL
SELECT 'liquidity_capital_structure' AS table_name, (SELECT count(*) FROM liquidity_capital_structure) AS row_count
UNION ALL
SELECT 'sector_heatmap' AS table_name, (SELECT count(*) FROM sector_heatmap) AS row_count
UNION ALL
SELECT 'yoy_growth' AS table_name, (SELECT count(*) FROM yoy_growth) AS row_count
UNION ALL
SELECT 'quality_report' AS table_name, (SELECT count(*) FROM quality_report) AS row_count
