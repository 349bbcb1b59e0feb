-- Defaults per business type (NULL for unknown clients) and month start, each transaction once.
WITH p AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, client_id, payment_code,
        make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS ts
    FROM payments),
c AS (
    SELECT client_id, entity_type
    FROM (SELECT *, row_number() OVER (PARTITION BY client_id
            ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities)
    WHERE rn = 1)
SELECT c.entity_type, date_trunc('month', p.ts) AS month_start, count(*) AS defaults
FROM p LEFT JOIN c ON p.client_id = c.client_id
WHERE p.payment_code = 'DEFAULT' AND p.ts IS NOT NULL
GROUP BY 1, 2
