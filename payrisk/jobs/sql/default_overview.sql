-- Defaulted money, cases and clients with their shares.
WITH p AS (SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime FROM payments),
c AS (SELECT client_id, entity_type, entity_year_established, CAST(2025 - entity_year_established AS INTEGER) AS entity_age FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities) WHERE rn = 1),
a AS (SELECT p.*, c.entity_type, c.entity_year_established, c.entity_age FROM p JOIN c ON p.client_id = c.client_id)
, s AS (
    SELECT CAST(round_even(COALESCE(SUM(CAST(payment_amt AS DECIMAL(28, 8))) FILTER (WHERE payment_code = 'DEFAULT'), 0), 0) AS DOUBLE) AS d,
        CAST(SUM(CAST(payment_amt AS DECIMAL(28, 8))) AS DOUBLE) AS total,
        count(*) FILTER (WHERE payment_code = 'DEFAULT' AND payment_amt IS NOT NULL) AS num_defaults,
        count(DISTINCT transaction_id) AS tx,
        count(DISTINCT client_id) FILTER (WHERE payment_code = 'DEFAULT') AS default_clients,
        count(DISTINCT client_id) AS clients
    FROM a)
SELECT d AS defaulted_amount, CASE WHEN total <> 0 THEN d / total END AS defaulted_amount_share, num_defaults,
    CASE WHEN tx > 0 THEN num_defaults / tx END AS default_share, default_clients,
    CASE WHEN clients > 0 THEN default_clients / clients END AS default_client_share
FROM s
