-- annual cash-flow statements, reports without operating cash flow dropped.
SELECT ticker AS stock_ticker, 'annual' AS report_type, report_date,
       operating_cash_flow, investing_cash_flow, financing_cash_flow, free_cash_flow,
       capital_expenditure AS capex, stock_based_compensation AS sbc,
       depreciation_and_amortization AS depreciation_amortization, cash_dividends_paid AS dividends_paid,
       repurchase_of_capital_stock AS stock_buybacks, issuance_of_debt AS debt_issued, repayment_of_debt AS debt_repaid,
       load_id
FROM cash_flows_merged
WHERE period = 'annual' AND operating_cash_flow IS NOT NULL
