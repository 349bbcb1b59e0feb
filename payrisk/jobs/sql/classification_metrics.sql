-- The rule 'defaulted before' against actual defaults.
WITH p AS (SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime FROM payments),
c AS (SELECT client_id, entity_type, entity_year_established, CAST(2025 - entity_year_established AS INTEGER) AS entity_age FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities) WHERE rn = 1),
a AS (SELECT p.*, c.entity_type, c.entity_year_established, c.entity_age FROM p JOIN c ON p.client_id = c.client_id)
, h AS (SELECT r.transaction_id, COUNT(*) FILTER (WHERE e.payment_code = 'DEFAULT') AS n_def FROM p r JOIN p e ON e.client_id = r.client_id AND e.transaction_id < r.transaction_id GROUP BY r.transaction_id),
s AS (SELECT CASE WHEN a.payment_code = 'DEFAULT' THEN 1 ELSE 0 END AS y, CASE WHEN COALESCE(h.n_def, 0) >= 1 THEN 1 ELSE 0 END AS yhat FROM a LEFT JOIN h ON a.transaction_id = h.transaction_id),
m AS (SELECT count(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp, count(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp, count(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn, count(*) FILTER (WHERE y = 0 AND yhat = 0) AS tn FROM s),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM m)
SELECT tp, fp, fn, tn, precision, recall, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy FROM r
