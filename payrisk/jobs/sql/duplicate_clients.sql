-- Every line of a client id listed more than once.
SELECT l.source_line, l.client_id, l.entity_type, l.entity_year_established, n.lines
FROM client_entities l JOIN (SELECT client_id, count(*) AS lines FROM client_entities GROUP BY client_id HAVING count(*) > 1) n
    ON l.client_id = n.client_id
