-- Repayments, defaults, default share and defaulted amount per contract, with the client's type.
WITH p AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id,
        CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code
    FROM payments),
c AS (
    SELECT client_id, entity_type
    FROM (SELECT *, row_number() OVER (PARTITION BY client_id
            ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities)
    WHERE rn = 1),
g AS (
    SELECT contract_id, min(client_id) AS client_id, count(*) AS repayments,
        count(*) FILTER (WHERE payment_code = 'DEFAULT') AS defaults,
        CAST(COALESCE(SUM(CAST(payment_amt AS DECIMAL(28, 8))) FILTER (WHERE payment_code = 'DEFAULT'), 0) AS DOUBLE) AS defaulted_amount
    FROM p WHERE contract_id IS NOT NULL GROUP BY contract_id)
SELECT g.contract_id, g.client_id, c.entity_type, g.repayments, g.defaults,
    g.defaults / g.repayments AS default_rate, g.defaulted_amount
FROM g LEFT JOIN c ON g.client_id = c.client_id
