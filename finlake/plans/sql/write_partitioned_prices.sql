-- Staged prices with the first day of their trading month.
SELECT *, CAST(date_trunc('month', measurement_date) AS DATE) AS price_month
FROM stage_prices
