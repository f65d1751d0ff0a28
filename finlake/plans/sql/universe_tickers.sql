-- Distinct normalised universe symbols.
SELECT DISTINCT sym AS ticker
FROM (
    SELECT replace(upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')), '.', '-') AS sym
    FROM ticker_list
    WHERE ticker IS NOT NULL
)
WHERE sym <> ''
