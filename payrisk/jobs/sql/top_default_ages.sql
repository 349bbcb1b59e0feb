-- The five ages with the highest default rate.
WITH p AS (SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime FROM payments),
c AS (SELECT client_id, entity_type, entity_year_established, CAST(2025 - entity_year_established AS INTEGER) AS entity_age FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities) WHERE rn = 1),
a AS (SELECT p.*, c.entity_type, c.entity_year_established, c.entity_age FROM p JOIN c ON p.client_id = c.client_id)
, r AS (SELECT entity_age, count(*) AS transactions, count(*) FILTER (WHERE payment_code = 'DEFAULT') / count(*) AS default_rate FROM a WHERE entity_age IS NOT NULL GROUP BY entity_age)
SELECT CAST(row_number() OVER (ORDER BY default_rate DESC, entity_age) AS INTEGER) AS rank, entity_age, transactions, default_rate FROM r ORDER BY rank LIMIT 5
