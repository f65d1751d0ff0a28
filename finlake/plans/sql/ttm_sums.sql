-- Sums over the newest four joined quarters, for tickers with at least four.
SELECT stock_ticker,
       sum(total_revenue) AS ttm_total_revenue, sum(gross_profit) AS ttm_gross_profit, sum(net_income) AS ttm_net_income,
       sum(operating_expenses) AS ttm_operating_expenses, sum(operating_income_ebit) AS ttm_operating_income_ebit,
       sum(interest_expense) AS ttm_interest_expense, sum(rd_expenses) AS ttm_rd_expenses, sum(sga_expenses) AS ttm_sga_expenses,
       sum(free_cash_flow) AS ttm_free_cash_flow, sum(operating_cash_flow) AS ttm_operating_cash_flow,
       sum(dividends_paid) AS ttm_dividends_paid, sum(eps) AS ttm_eps
FROM align_quarterly_statements
WHERE recency_rank <= 4
GROUP BY stock_ticker
HAVING count(*) = 4
