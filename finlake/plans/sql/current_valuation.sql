-- Current ratios beside the sector's medians and means (NULL sector is one peer group).
SELECT *,
       median(pe_ratio) OVER w AS sector_median_pe,
       median(ps_ratio) OVER w AS sector_median_ps,
       median(pcf_ratio) OVER w AS sector_median_pcf,
       avg(gross_margin) OVER w AS sector_avg_gross_margin,
       avg(net_profit_margin) OVER w AS sector_avg_net_margin,
       avg(free_cash_flow_margin) OVER w AS sector_avg_free_cash_flow_margin,
       avg(revenue_per_share) OVER w AS sector_avg_revenue_per_share,
       avg(eps) OVER w AS sector_avg_eps,
       avg(free_cash_flow_per_share) OVER w AS sector_avg_free_cash_flow_per_share,
       avg(roe) OVER w AS sector_avg_roe,
       avg(roa) OVER w AS sector_avg_roa,
       avg(current_ratio) OVER w AS sector_avg_current_ratio,
       avg(debt_to_equity) OVER w AS sector_avg_debt_to_equity,
       avg(asset_turnover) OVER w AS sector_avg_asset_turnover,
       avg(dividend_payout_ratio) OVER w AS sector_avg_dividend_payout_ratio,
       avg(dividend_yield) OVER w AS sector_avg_dividend_yield
FROM valuation_metrics
WINDOW w AS (PARTITION BY sector)
