-- Growth against each ticker's previous annual report, as fractions.
SELECT stock_ticker, report_date,
       (total_revenue - pr) / nullif(abs(pr), 0) AS yoy_revenue_growth,
       (net_income - pn) / nullif(abs(pn), 0) AS yoy_net_income_growth,
       (dividends_paid - pd) / nullif(abs(pd), 0) AS yoy_dividend_growth
FROM (
    SELECT *,
           lag(total_revenue) OVER w AS pr, lag(net_income) OVER w AS pn, lag(dividends_paid) OVER w AS pd
    FROM annual_financials
    WINDOW w AS (PARTITION BY stock_ticker ORDER BY report_date)
)
