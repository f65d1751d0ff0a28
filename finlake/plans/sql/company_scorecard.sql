-- Nine ratios per company against its sector benchmark.
SELECT stock_ticker, sector, metric, value, benchmark, value - benchmark AS delta,
       CASE
           WHEN value - benchmark IS NULL THEN NULL
           WHEN value - benchmark = 0 THEN 'equal'
           WHEN lower_better AND value - benchmark < 0 THEN 'better'
           WHEN NOT lower_better AND value - benchmark > 0 THEN 'better'
           ELSE 'worse'
       END AS direction
FROM current_valuation v,
LATERAL (VALUES
    ('pe_ratio', v.pe_ratio, v.sector_median_pe, true),
    ('ps_ratio', v.ps_ratio, v.sector_median_ps, true),
    ('gross_margin', v.gross_margin, v.sector_avg_gross_margin, false),
    ('net_profit_margin', v.net_profit_margin, v.sector_avg_net_margin, false),
    ('free_cash_flow_margin', v.free_cash_flow_margin, v.sector_avg_free_cash_flow_margin, false),
    ('roe', v.roe, v.sector_avg_roe, false),
    ('current_ratio', v.current_ratio, v.sector_avg_current_ratio, false),
    ('debt_to_equity', v.debt_to_equity, v.sector_avg_debt_to_equity, false),
    ('asset_turnover', v.asset_turnover, v.sector_avg_asset_turnover, false)
) AS u(metric, value, benchmark, lower_better)
