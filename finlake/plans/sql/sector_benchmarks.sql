-- One row per sector (NULL included) with its peer medians and means.
SELECT sector, count(*) AS companies,
       median(pe_ratio) AS sector_median_pe, median(ps_ratio) AS sector_median_ps, median(pcf_ratio) AS sector_median_pcf,
       avg(gross_margin) AS sector_avg_gross_margin, avg(net_profit_margin) AS sector_avg_net_margin,
       avg(free_cash_flow_margin) AS sector_avg_free_cash_flow_margin, avg(revenue_per_share) AS sector_avg_revenue_per_share,
       avg(eps) AS sector_avg_eps, avg(free_cash_flow_per_share) AS sector_avg_free_cash_flow_per_share,
       avg(roe) AS sector_avg_roe, avg(roa) AS sector_avg_roa, avg(current_ratio) AS sector_avg_current_ratio,
       avg(debt_to_equity) AS sector_avg_debt_to_equity, avg(asset_turnover) AS sector_avg_asset_turnover,
       avg(dividend_payout_ratio) AS sector_avg_dividend_payout_ratio, avg(dividend_yield) AS sector_avg_dividend_yield
FROM valuation_metrics
GROUP BY sector
