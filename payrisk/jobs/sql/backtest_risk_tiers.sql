-- Outcomes of the second half of 2018 by the tier set from earlier payments only.
WITH p AS (SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime FROM payments),
k AS (WITH payments AS (SELECT * FROM main.payments WHERE transaction_date < 1530403200) SELECT * FROM {{fct_clients_risks}}),
o AS (SELECT p.*, COALESCE(k.risk_level, 'Unscored') AS risk_level FROM p LEFT JOIN k USING (client_id)
    WHERE client_id IS NOT NULL AND transaction_datetime >= TIMESTAMP '2018-07-01'),
levels AS (SELECT unnest(['Low', 'Medium', 'High', 'Critical', 'Unscored']) AS risk_level)
SELECT l.risk_level,
    CASE WHEN l.risk_level = 'Unscored' THEN count(DISTINCT o.client_id) ELSE (SELECT count(*) FROM k WHERE k.risk_level = l.risk_level) END AS clients,
    count(o.transaction_id) AS transactions, count(*) FILTER (WHERE o.payment_code = 'DEFAULT') AS defaults,
    CAST(COALESCE(SUM(CAST(o.payment_amt AS DECIMAL(28, 8))) FILTER (WHERE o.payment_code = 'DEFAULT'), 0) AS DOUBLE) AS defaulted_amount,
    CASE WHEN count(o.transaction_id) > 0 THEN count(*) FILTER (WHERE o.payment_code = 'DEFAULT') / count(o.transaction_id) END AS default_rate
FROM levels l LEFT JOIN o ON o.risk_level = l.risk_level GROUP BY l.risk_level
