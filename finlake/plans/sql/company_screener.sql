-- P/E against net margin, placed by the sector's medians.
SELECT stock_ticker, sector, pe_ratio, net_profit_margin, current_market_cap_billions, sector_median_pe,
       sector_median_net_margin,
       CASE WHEN pe_ratio IS NULL OR net_profit_margin IS NULL OR sector_median_pe IS NULL OR sector_median_net_margin IS NULL
            THEN NULL
            ELSE (CASE WHEN pe_ratio <= sector_median_pe THEN 'cheap' ELSE 'expensive' END) || '_' ||
                 (CASE WHEN net_profit_margin >= sector_median_net_margin THEN 'profitable' ELSE 'unprofitable' END)
       END AS quadrant
FROM (
    SELECT *, median(net_profit_margin) OVER (PARTITION BY sector) AS sector_median_net_margin
    FROM current_valuation
)
