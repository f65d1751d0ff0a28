-- Liquidity and debt-service ratios per annual report.
SELECT stock_ticker, report_date,
       current_assets / nullif(current_liabilities, 0) AS current_ratio,
       (current_assets - inventory) / nullif(current_liabilities, 0) AS quick_ratio,
       cash_and_cash, total_debt,
       operating_income_ebit / nullif(interest_expense, 0) AS interest_coverage
FROM annual_financials
