-- Six donut-chart components per company, in billions.
SELECT p.stock_ticker, p.latest_report_date, u.chart_type, u.component, u.amount, p.total_assets / 1e9 AS total_reference
FROM pivot_balance_items p,
LATERAL (VALUES
    ('Liquidity Profile', 'Cash & Equivalents', p.cash / 1e9),
    ('Liquidity Profile', 'Current Assets (ex-Cash)', (p.current_assets - p.cash) / 1e9),
    ('Liquidity Profile', 'Non-Current Assets', (p.total_assets - p.current_assets) / 1e9),
    ('Capital Structure', 'Total Debt', p.total_debt / 1e9),
    ('Capital Structure', 'Stockholders Equity', p.stockholders_equity / 1e9),
    ('Capital Structure', 'Other Liabilities', (p.total_assets - (p.total_debt + p.stockholders_equity)) / 1e9)
) AS u(chart_type, component, amount)
