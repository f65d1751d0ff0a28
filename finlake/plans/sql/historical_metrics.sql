-- Annual reports with ratios at the as-of price and fiscal-year labels.
SELECT *, CASE WHEN recency_rank = 1 THEN 'FY0 (Latest)' ELSE 'FY-' || CAST(recency_rank - 1 AS VARCHAR) END AS financial_year_label
FROM (
    SELECT a.*, pr.sector, pr.employee_count,
           a.historical_market_cap / 1e9 AS market_cap_billions,
           a.close_price / nullif(a.eps, 0) AS pe_ratio,
           a.close_price / nullif(a.total_revenue / nullif(a.shares_outstanding, 0), 0) AS ps_ratio,
           a.close_price / nullif(a.operating_cash_flow / nullif(a.shares_outstanding, 0), 0) AS pcf_ratio,
           (a.gross_profit / nullif(a.total_revenue, 0)) * 100 AS gross_margin,
           (a.net_income / nullif(a.total_revenue, 0)) * 100 AS net_profit_margin,
           (a.free_cash_flow / nullif(a.total_revenue, 0)) * 100 AS free_cash_flow_margin,
           a.total_revenue / nullif(a.shares_outstanding, 0) AS revenue_per_share,
           a.free_cash_flow / nullif(a.shares_outstanding, 0) AS free_cash_flow_per_share,
           (a.net_income / nullif(a.stockholders_equity, 0)) * 100 AS roe,
           (a.net_income / nullif(a.total_assets, 0)) * 100 AS roa,
           a.current_assets / nullif(a.current_liabilities, 0) AS current_ratio,
           a.total_debt / nullif(a.stockholders_equity, 0) AS debt_to_equity,
           a.total_revenue / nullif(a.total_assets, 0) AS asset_turnover,
           (a.dividends_paid / nullif(a.net_income, 0)) * 100 AS dividend_payout_ratio,
           ((a.dividends_paid / nullif(a.shares_outstanding, 0)) / nullif(a.close_price, 0)) * 100 AS dividend_yield,
           row_number() OVER (PARTITION BY a.stock_ticker ORDER BY a.report_date DESC) AS recency_rank
    FROM annual_financials a
    LEFT JOIN stage_profile pr ON pr.stock_ticker = a.stock_ticker
)
