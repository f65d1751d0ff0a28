-- Each landed label with its snake_case name.
SELECT
    line_item,
    lower(regexp_replace(trim(regexp_replace(regexp_replace(line_item,
        '([a-z0-9])([A-Z])', '\1_\2', 'g'),
        '([A-Z])([A-Z][a-z])', '\1_\2', 'g')),
        ' +', '_', 'g')) AS column_name
FROM (SELECT DISTINCT line_item FROM statement_cells)
