-- Quarterly income reports joined to the same calendar quarter's latest balance sheet and cash flow, ranked.
SELECT
    i.stock_ticker, i.report_date,
    i.total_revenue, i.gross_profit, i.operating_expenses, i.operating_income_ebit, i.net_income, i.eps,
    i.interest_expense, i.rd_expenses, i.sga_expenses,
    b.total_assets, b.current_assets, b.cash_and_cash, b.inventory, b.net_ppe, b.goodwill, b.current_liabilities,
    b.total_debt, b.long_term_debt, b.net_debt, b.stockholders_equity, b.retained_earnings, b.shares_outstanding,
    c.operating_cash_flow, c.investing_cash_flow, c.financing_cash_flow, c.free_cash_flow, c.capex, c.sbc,
    c.depreciation_amortization, abs(c.dividends_paid) AS dividends_paid, c.stock_buybacks, c.debt_issued, c.debt_repaid,
    row_number() OVER (PARTITION BY i.stock_ticker ORDER BY i.report_date DESC) AS recency_rank
FROM stage_income_quarterly i
JOIN (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_ticker, year(report_date), quarter(report_date)
                                     ORDER BY report_date DESC) AS rn
        FROM stage_balance_quarterly
    ) WHERE rn = 1
) b ON b.stock_ticker = i.stock_ticker AND year(b.report_date) = year(i.report_date) AND quarter(b.report_date) = quarter(i.report_date)
JOIN (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_ticker, year(report_date), quarter(report_date)
                                     ORDER BY report_date DESC) AS rn
        FROM stage_cash_flow_quarterly
    ) WHERE rn = 1
) c ON c.stock_ticker = i.stock_ticker AND year(c.report_date) = year(i.report_date) AND quarter(c.report_date) = quarter(i.report_date)
