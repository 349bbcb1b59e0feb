-- Lifetime totals per client over one line per transaction; exact decimal sums.
WITH p AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id,
        CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code
    FROM payments)
SELECT client_id,
    CAST(COALESCE(SUM(CAST(payment_amt AS DECIMAL(28, 8))) FILTER (WHERE payment_code <> 'DEFAULT'), 0) AS DOUBLE)
        AS total_amount_paid,
    CAST(AVG(CAST(payment_amt AS DECIMAL(28, 8))) FILTER (WHERE payment_code <> 'DEFAULT') AS DOUBLE)
        AS avg_amount_per_transaction,
    COUNT(*) FILTER (WHERE payment_code <> 'DEFAULT') AS num_payments,
    COUNT(DISTINCT contract_id) AS num_contracts,
    COUNT(*) FILTER (WHERE payment_code = 'DEFAULT') AS num_defaults,
    CAST(COALESCE(SUM(CAST(payment_amt AS DECIMAL(28, 8))) FILTER (WHERE payment_code = 'DEFAULT'), 0) AS DOUBLE)
        AS total_defaulted_amount
FROM p
WHERE client_id IS NOT NULL
GROUP BY client_id
