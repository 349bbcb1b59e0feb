-- Zero-filled defaults per (type, month) over types and months with defaults.
WITH p AS (SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime FROM payments),
c AS (SELECT client_id, entity_type, entity_year_established, CAST(2025 - entity_year_established AS INTEGER) AS entity_age FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities) WHERE rn = 1),
a AS (SELECT p.*, c.entity_type, c.entity_year_established, c.entity_age FROM p JOIN c ON p.client_id = c.client_id)
, b AS (SELECT entity_type, CAST(month(transaction_datetime) AS INTEGER) AS month FROM a WHERE payment_code = 'DEFAULT' AND entity_type IS NOT NULL AND transaction_datetime IS NOT NULL)
SELECT t.entity_type, m.month, (SELECT count(*) FROM b WHERE b.entity_type = t.entity_type AND b.month = m.month) AS defaults
FROM (SELECT DISTINCT entity_type FROM b) t, (SELECT DISTINCT month FROM b) m
