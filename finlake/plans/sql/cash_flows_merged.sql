-- One wide current cash-flow statement per report.
SELECT
    ticker, period, report_date,
    max(value) FILTER (WHERE column_name = 'operating_cash_flow') AS operating_cash_flow,
    max(value) FILTER (WHERE column_name = 'investing_cash_flow') AS investing_cash_flow,
    max(value) FILTER (WHERE column_name = 'financing_cash_flow') AS financing_cash_flow,
    max(value) FILTER (WHERE column_name = 'free_cash_flow') AS free_cash_flow,
    max(value) FILTER (WHERE column_name = 'capital_expenditure') AS capital_expenditure,
    max(value) FILTER (WHERE column_name = 'stock_based_compensation') AS stock_based_compensation,
    max(value) FILTER (WHERE column_name = 'depreciation_and_amortization') AS depreciation_and_amortization,
    max(value) FILTER (WHERE column_name = 'cash_dividends_paid') AS cash_dividends_paid,
    max(value) FILTER (WHERE column_name = 'repurchase_of_capital_stock') AS repurchase_of_capital_stock,
    max(value) FILTER (WHERE column_name = 'issuance_of_debt') AS issuance_of_debt,
    max(value) FILTER (WHERE column_name = 'repayment_of_debt') AS repayment_of_debt,
    max(load_id) AS load_id,
    max(fetched_at) AS fetched_at
FROM statement_cells_current
WHERE statement = 'cash_flow'
GROUP BY ticker, period, report_date
