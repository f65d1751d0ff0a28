-- Landed payloads that are missing or not exactly one JSON object.
SELECT ticker, load_id, fetched_at, payload,
       CASE WHEN payload IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM company_payloads
WHERE payload IS NULL
   OR NOT json_valid(payload)
   OR (CASE WHEN json_valid(payload) THEN json_type(payload) END) <> 'OBJECT'
