-- Thirty-bin histograms of age over all and over defaulted rows.
WITH p AS (SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime FROM payments),
c AS (SELECT client_id, entity_type, entity_year_established, CAST(2025 - entity_year_established AS INTEGER) AS entity_age FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities) WHERE rn = 1),
a AS (SELECT p.*, c.entity_type, c.entity_year_established, c.entity_age FROM p JOIN c ON p.client_id = c.client_id)
, v AS (SELECT 'all' AS population, CAST(entity_age AS DOUBLE) AS x FROM a WHERE entity_age IS NOT NULL
    UNION ALL SELECT 'default', CAST(entity_age AS DOUBLE) FROM a WHERE entity_age IS NOT NULL AND payment_code = 'DEFAULT'),
r AS (SELECT population, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY population),
b AS (SELECT population, lo, (hi - lo) / 30 AS w, CAST(bin AS INTEGER) AS bin FROM r, range(1, 31) t(bin))
SELECT b.population, b.bin, b.lo + (b.bin - 1) * b.w AS lower, b.lo + b.bin * b.w AS upper,
    (SELECT count(*) FROM v WHERE v.population = b.population AND least(greatest(CAST(floor((v.x - b.lo) / b.w) AS INTEGER) + 1, 1), 30) = b.bin) AS count
FROM b
