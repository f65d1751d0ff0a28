-- Every adjusted bar valued by the latest annual report up to its day, on the report's share basis.
WITH chosen_splits AS (
    SELECT ticker, CAST(ex_date AS DATE) AS ex_date, arg_max(ratio, fetched_at) AS ratio
    FROM stock_splits
    WHERE ratio > 0 AND isfinite(ratio)
    GROUP BY ALL
), reports AS (
    SELECT a.stock_ticker, a.report_date, any_value(a.shares_outstanding) AS s, any_value(a.eps) AS eps,
           any_value(a.total_revenue) AS revenue, any_value(a.operating_cash_flow) AS cash, coalesce(product(c.ratio), 1) AS basis
    FROM annual_financials a
    JOIN income_statements_merged i ON i.ticker = a.stock_ticker AND i.report_date = a.report_date AND i.period = 'annual'
    LEFT JOIN chosen_splits c ON c.ticker = a.stock_ticker AND c.ex_date > CAST(i.fetched_at AT TIME ZONE 'UTC' AS DATE)
    GROUP BY a.stock_ticker, a.report_date
), valued AS (
    SELECT b.stock_ticker, b.measurement_date, b.close_price, r.report_date, r.s, r.eps, r.revenue, r.cash, b.close_price * r.basis AS p
    FROM adjusted_prices b
    ASOF LEFT JOIN reports r ON r.stock_ticker = b.stock_ticker AND r.report_date <= b.measurement_date
)
SELECT stock_ticker, measurement_date, close_price, report_date, s * p AS market_cap, p / nullif(eps, 0) AS pe_ratio,
       p / nullif(revenue / nullif(s, 0), 0) AS ps_ratio, p / nullif(cash / nullif(s, 0), 0) AS pcf_ratio
FROM valued
