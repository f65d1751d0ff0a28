-- Latest four fiscal years of per-share and margin figures.
SELECT stock_ticker, report_date, recency_rank, financial_year_label,
       revenue_per_share, net_profit_margin, eps, free_cash_flow_per_share
FROM historical_metrics
WHERE recency_rank BETWEEN 1 AND 4
