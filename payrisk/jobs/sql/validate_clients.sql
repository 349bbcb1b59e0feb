-- Clients-file lines failing a check, with the sorted list of reasons (run year 2025).
WITH n AS (SELECT client_id, count(*) AS lines FROM client_entities GROUP BY client_id),
r AS (
    SELECT l.source_line, l.client_id, list_sort(list_filter([
        CASE WHEN n.lines > 1 THEN 'repeated_client' END,
        CASE WHEN l.entity_type IS NULL THEN 'null_entity_type' END,
        CASE WHEN l.entity_type IS NOT NULL AND l.entity_type NOT IN (SELECT entity_type FROM risk_rules) THEN 'unknown_entity_type' END,
        CASE WHEN l.entity_year_established IS NULL THEN 'null_year' END,
        CASE WHEN l.entity_year_established < 1800 OR l.entity_year_established > 2025 THEN 'year_out_of_range' END],
        lambda x: x IS NOT NULL)) AS reasons
    FROM client_entities l JOIN n ON l.client_id = n.client_id)
SELECT source_line, client_id, reasons FROM r WHERE len(reasons) > 0
