-- Profiles from the latest profile load, universe tickers with parseable payloads.
SELECT ticker, short_name, sector, industry, full_time_employees, long_business_summary, city, country, market_cap, load_id
FROM (
    SELECT
        ticker,
        payload ->> '$.shortName' AS short_name,
        payload ->> '$.sector' AS sector,
        payload ->> '$.industry' AS industry,
        CAST(payload ->> '$.fullTimeEmployees' AS BIGINT) AS full_time_employees,
        payload ->> '$.longBusinessSummary' AS long_business_summary,
        payload ->> '$.city' AS city,
        payload ->> '$.country' AS country,
        CAST(payload ->> '$.marketCap' AS DOUBLE) AS market_cap,
        load_id,
        row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) AS rn
    FROM company_payloads
    WHERE load_id = (SELECT load_id FROM company_payloads ORDER BY fetched_at DESC LIMIT 1)
      AND ticker IN (SELECT ticker FROM universe_tickers)
      AND payload IS NOT NULL
      AND json_valid(payload)
      AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
)
WHERE rn = 1
