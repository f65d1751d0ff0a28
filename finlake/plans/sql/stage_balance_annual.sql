-- annual balance sheets, reports without total assets dropped.
SELECT ticker AS stock_ticker, 'annual' AS report_type, report_date,
       total_assets, current_assets, cash_and_cash_equivalents AS cash_and_cash, inventory, net_ppe, goodwill,
       current_liabilities, total_debt, long_term_debt, net_debt, stockholders_equity, retained_earnings,
       ordinary_shares_number AS shares_outstanding, load_id
FROM balance_sheets_merged
WHERE period = 'annual' AND total_assets IS NOT NULL
