-- Every bar within seven days on or after each annual report date; a report without one keeps a NULL row.
SELECT i.stock_ticker, i.report_date, p.measurement_date, p.close_price,
       CAST(date_diff('day', i.report_date, p.measurement_date) AS INTEGER) AS day_offset
FROM stage_income_annual i
LEFT JOIN stage_prices p
  ON p.stock_ticker = i.stock_ticker AND p.measurement_date BETWEEN i.report_date AND i.report_date + 7
