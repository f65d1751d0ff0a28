-- The heatmap with sectors as rows.
SELECT sector,
       max(value) FILTER (WHERE metric = 'Gross Margin') AS gross_margin,
       max(value) FILTER (WHERE metric = 'Net Margin') AS net_margin,
       max(value) FILTER (WHERE metric = 'FCF Margin') AS fcf_margin,
       max(value) FILTER (WHERE metric = 'ROE') AS roe,
       max(value) FILTER (WHERE metric = 'P/E Ratio') AS pe_ratio,
       max(value) FILTER (WHERE metric = 'P/S Ratio') AS ps_ratio,
       max(value) FILTER (WHERE metric = 'Current Ratio') AS current_ratio,
       max(value) FILTER (WHERE metric = 'Debt/Equity') AS debt_to_equity
FROM sector_heatmap
GROUP BY sector
