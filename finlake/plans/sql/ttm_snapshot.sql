-- One current row per company with four joined quarters.
SELECT b.stock_ticker, b.latest_report_date, p.latest_price_date, p.current_price,
       b.shares_outstanding, b.stockholders_equity, b.total_debt, b.total_assets, b.cash_and_cash, b.current_assets,
       b.current_liabilities,
       s.ttm_total_revenue, s.ttm_gross_profit, s.ttm_net_income, s.ttm_operating_expenses, s.ttm_operating_income_ebit,
       s.ttm_interest_expense, s.ttm_rd_expenses, s.ttm_sga_expenses, s.ttm_free_cash_flow, s.ttm_operating_cash_flow,
       s.ttm_dividends_paid, s.ttm_eps,
       b.shares_outstanding * p.current_price AS current_market_cap
FROM latest_balance b
JOIN ttm_sums s ON s.stock_ticker = b.stock_ticker
LEFT JOIN latest_price p ON p.stock_ticker = b.stock_ticker
