-- Annual income reports with the same calendar year's nearest balance sheet and cash flow.
SELECT
    i.stock_ticker, i.report_type, i.report_date,
    i.total_revenue, i.gross_profit, i.operating_expenses, i.operating_income_ebit, i.net_income, i.eps,
    i.interest_expense, i.rd_expenses, i.sga_expenses,
    b.total_assets, b.current_assets, b.cash_and_cash, b.inventory, b.net_ppe, b.goodwill, b.current_liabilities,
    b.total_debt, b.long_term_debt, b.net_debt, b.stockholders_equity, b.retained_earnings, b.shares_outstanding,
    c.operating_cash_flow, c.investing_cash_flow, c.financing_cash_flow, c.free_cash_flow, c.capex, c.sbc,
    c.depreciation_amortization, abs(c.dividends_paid) AS dividends_paid, c.stock_buybacks, c.debt_issued, c.debt_repaid
FROM stage_income_annual i
LEFT JOIN (
    SELECT * FROM (
        SELECT i2.stock_ticker AS k, i2.report_date AS d, b2.*,
               row_number() OVER (PARTITION BY i2.stock_ticker, i2.report_date
                                  ORDER BY abs(date_diff('day', i2.report_date, b2.report_date)), b2.report_date DESC) AS rn
        FROM stage_income_annual i2
        JOIN stage_balance_annual b2 ON b2.stock_ticker = i2.stock_ticker AND year(b2.report_date) = year(i2.report_date)
    ) WHERE rn = 1
) b ON b.k = i.stock_ticker AND b.d = i.report_date
LEFT JOIN (
    SELECT * FROM (
        SELECT i3.stock_ticker AS k, i3.report_date AS d, c3.*,
               row_number() OVER (PARTITION BY i3.stock_ticker, i3.report_date
                                  ORDER BY abs(date_diff('day', i3.report_date, c3.report_date)), c3.report_date DESC) AS rn
        FROM stage_income_annual i3
        JOIN stage_cash_flow_annual c3 ON c3.stock_ticker = i3.stock_ticker AND year(c3.report_date) = year(i3.report_date)
    ) WHERE rn = 1
) c ON c.k = i.stock_ticker AND c.d = i.report_date
