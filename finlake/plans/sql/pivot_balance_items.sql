-- Five balance items per company, missing, NULL or negative amounts as 0.
SELECT stock_ticker, latest_report_date,
       greatest(coalesce(max(amount) FILTER (WHERE financial_item = 'Cash & Cash Equivalents'), 0), 0) AS cash,
       greatest(coalesce(max(amount) FILTER (WHERE financial_item = 'Current Assets'), 0), 0) AS current_assets,
       greatest(coalesce(max(amount) FILTER (WHERE financial_item = 'Total Assets'), 0), 0) AS total_assets,
       greatest(coalesce(max(amount) FILTER (WHERE financial_item = 'Total Debt'), 0), 0) AS total_debt,
       greatest(coalesce(max(amount) FILTER (WHERE financial_item = 'Stockholders Equity'), 0), 0) AS stockholders_equity
FROM ttm_line_items
WHERE financial_category = 'Balance Sheet'
GROUP BY stock_ticker, latest_report_date
