-- Annual rows whose price date is before the report date or more than seven days after.
SELECT stock_ticker, report_date, measurement_date, CAST(date_diff('day', report_date, measurement_date) AS INTEGER) AS gap_days
FROM annual_financials
WHERE date_diff('day', report_date, measurement_date) < 0 OR date_diff('day', report_date, measurement_date) > 7
