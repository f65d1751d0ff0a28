-- Medians of eight current fractions per named sector.
SELECT pr.sector,
       median(s.ttm_gross_profit / nullif(s.ttm_total_revenue, 0)) AS gross_margin,
       median(s.ttm_net_income / nullif(s.ttm_total_revenue, 0)) AS net_margin,
       median(s.ttm_free_cash_flow / nullif(s.ttm_total_revenue, 0)) AS fcf_margin,
       median(s.ttm_net_income / nullif(s.stockholders_equity, 0)) AS roe,
       median(s.current_price / nullif(s.ttm_eps, 0)) AS pe_ratio,
       median(s.current_price / nullif(s.ttm_total_revenue / nullif(s.shares_outstanding, 0), 0)) AS ps_ratio,
       median(s.current_assets / nullif(s.current_liabilities, 0)) AS current_ratio,
       median(s.total_debt / nullif(s.stockholders_equity, 0)) AS debt_to_equity
FROM ttm_snapshot s
JOIN stage_profile pr ON pr.stock_ticker = s.stock_ticker
WHERE pr.sector IS NOT NULL
GROUP BY pr.sector
