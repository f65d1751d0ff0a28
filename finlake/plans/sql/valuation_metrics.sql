-- Snapshot rows with profile fields and the sixteen current ratios.
SELECT s.*,
       s.current_market_cap / 1e9 AS current_market_cap_billions,
       pr.sector, pr.employee_count,
       s.current_price / nullif(s.ttm_eps, 0) AS pe_ratio,
       s.current_price / nullif(s.ttm_total_revenue / nullif(s.shares_outstanding, 0), 0) AS ps_ratio,
       s.current_price / nullif(s.ttm_operating_cash_flow / nullif(s.shares_outstanding, 0), 0) AS pcf_ratio,
       (s.ttm_gross_profit / nullif(s.ttm_total_revenue, 0)) * 100 AS gross_margin,
       (s.ttm_net_income / nullif(s.ttm_total_revenue, 0)) * 100 AS net_profit_margin,
       (s.ttm_free_cash_flow / nullif(s.ttm_total_revenue, 0)) * 100 AS free_cash_flow_margin,
       s.ttm_total_revenue / nullif(s.shares_outstanding, 0) AS revenue_per_share,
       s.ttm_eps AS eps,
       s.ttm_free_cash_flow / nullif(s.shares_outstanding, 0) AS free_cash_flow_per_share,
       (s.ttm_net_income / nullif(s.stockholders_equity, 0)) * 100 AS roe,
       (s.ttm_net_income / nullif(s.total_assets, 0)) * 100 AS roa,
       s.current_assets / nullif(s.current_liabilities, 0) AS current_ratio,
       s.total_debt / nullif(s.stockholders_equity, 0) AS debt_to_equity,
       s.ttm_total_revenue / nullif(s.total_assets, 0) AS asset_turnover,
       (s.ttm_dividends_paid / nullif(s.ttm_net_income, 0)) * 100 AS dividend_payout_ratio,
       ((s.ttm_dividends_paid / nullif(s.shares_outstanding, 0)) / nullif(s.current_price, 0)) * 100 AS dividend_yield
FROM ttm_snapshot s
LEFT JOIN stage_profile pr ON pr.stock_ticker = s.stock_ticker
