-- annual income statements, reports without revenue dropped.
SELECT ticker AS stock_ticker, 'annual' AS report_type, report_date,
       total_revenue, gross_profit, operating_expense AS operating_expenses, ebit AS operating_income_ebit,
       net_income, diluted_eps AS eps, interest_expense, research_and_development AS rd_expenses,
       selling_general_and_administration AS sga_expenses, load_id
FROM income_statements_merged
WHERE period = 'annual' AND total_revenue IS NOT NULL
