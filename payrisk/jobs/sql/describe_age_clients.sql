-- Summary of business age over resolved clients.
WITH p AS (SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime FROM payments),
c AS (SELECT client_id, entity_type, entity_year_established, CAST(2025 - entity_year_established AS INTEGER) AS entity_age FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities) WHERE rn = 1),
a AS (SELECT p.*, c.entity_type, c.entity_year_established, c.entity_age FROM p JOIN c ON p.client_id = c.client_id)
SELECT count(entity_age) AS n, avg(entity_age) AS mean, CASE WHEN count(entity_age) >= 2 THEN stddev_samp(entity_age) END AS std,
    CAST(min(entity_age) AS DOUBLE) AS min, quantile_cont(entity_age, 0.25) AS q25, quantile_cont(entity_age, 0.5) AS median,
    quantile_cont(entity_age, 0.75) AS q75, CAST(max(entity_age) AS DOUBLE) AS max
FROM c WHERE entity_age IS NOT NULL
