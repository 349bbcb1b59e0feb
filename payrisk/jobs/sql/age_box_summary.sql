-- Box-plot figures of business age per payment code.
WITH p AS (SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime FROM payments),
c AS (SELECT client_id, entity_type, entity_year_established, CAST(2025 - entity_year_established AS INTEGER) AS entity_age FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities) WHERE rn = 1),
a AS (SELECT p.*, c.entity_type, c.entity_year_established, c.entity_age FROM p JOIN c ON p.client_id = c.client_id)
, b AS (SELECT payment_code, CAST(entity_age AS DOUBLE) AS x FROM a WHERE entity_age IS NOT NULL AND payment_code IS NOT NULL),
q AS (SELECT payment_code, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM b GROUP BY payment_code),
w AS (SELECT q.payment_code, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM b JOIN q USING (payment_code) GROUP BY q.payment_code)
SELECT q.payment_code, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
    (SELECT count(*) FROM b WHERE b.payment_code = q.payment_code AND (b.x < w.whisker_low OR b.x > w.whisker_high)) AS outliers
FROM q JOIN w USING (payment_code)
