-- Defaults per client and month with the month's share.
WITH p AS (SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime FROM payments),
c AS (SELECT client_id, entity_type, entity_year_established, CAST(2025 - entity_year_established AS INTEGER) AS entity_age FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities) WHERE rn = 1),
a AS (SELECT p.*, c.entity_type, c.entity_year_established, c.entity_age FROM p JOIN c ON p.client_id = c.client_id)
, d AS (SELECT client_id, CAST(month(transaction_datetime) AS INTEGER) AS month, count(*) AS defaults, CAST(COALESCE(SUM(CAST(payment_amt AS DECIMAL(28, 8))), 0) AS DOUBLE) AS defaulted_amount FROM p WHERE payment_code = 'DEFAULT' AND client_id IS NOT NULL AND transaction_datetime IS NOT NULL GROUP BY 1, 2)
SELECT client_id, month, defaults, defaulted_amount, defaults / sum(defaults) OVER (PARTITION BY client_id) AS share_of_client_defaults FROM d
