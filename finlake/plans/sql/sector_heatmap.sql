-- Eight rounded sector medians per named sector (halves away from zero).
SELECT m.sector, u.metric, sign(u.v) * floor(abs(u.v) * 100 + 0.5) / 100 + 0.0 AS value, u.metric_type,
       CAST(u.display_order AS BIGINT) AS display_order
FROM sector_medians m,
LATERAL (VALUES
    (1, 'Gross Margin', 'quality', m.gross_margin * 100),
    (2, 'Net Margin', 'quality', m.net_margin * 100),
    (3, 'FCF Margin', 'quality', m.fcf_margin * 100),
    (4, 'ROE', 'quality', m.roe * 100),
    (5, 'P/E Ratio', 'valuation', m.pe_ratio),
    (6, 'P/S Ratio', 'valuation', m.ps_ratio),
    (7, 'Current Ratio', 'health', m.current_ratio),
    (8, 'Debt/Equity', 'health', m.debt_to_equity)
) AS u(display_order, metric, metric_type, v)
