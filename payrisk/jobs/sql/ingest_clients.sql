-- One line per client: the latest year (NULL lowest), the first line on ties.
SELECT client_id, entity_type, entity_year_established
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY client_id ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn
    FROM client_entities)
WHERE rn = 1
