-- Runs of missed repayments: defaults of a contract that wait for the same next payment.
WITH p AS (SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime FROM payments),
paid AS (SELECT contract_id, transaction_id FROM p WHERE payment_code <> 'DEFAULT'),
missed AS (SELECT p.*, paid.transaction_id AS ended_by FROM p ASOF LEFT JOIN paid ON p.contract_id = paid.contract_id AND p.transaction_id < paid.transaction_id
    WHERE payment_code = 'DEFAULT' AND p.contract_id IS NOT NULL)
SELECT contract_id, min(transaction_id) AS first_transaction_id, max(transaction_id) AS last_transaction_id, count(*) AS missed_payments,
    CAST(COALESCE(SUM(CAST(payment_amt AS DECIMAL(28, 8))), 0) AS DOUBLE) AS missed_amount, ended_by
FROM missed GROUP BY contract_id, ended_by
