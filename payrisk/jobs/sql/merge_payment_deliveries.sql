-- Payments upserted with every delivery: per transaction the highest delivery wins, else the original line.
WITH l AS (
    SELECT transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt,
        payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime,
        CAST(NULL AS INTEGER) AS delivery_no
    FROM payments
    UNION ALL
    SELECT transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END,
        payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000), delivery_no
    FROM payment_deliveries)
SELECT DISTINCT ON (transaction_id) * FROM l ORDER BY transaction_id, COALESCE(delivery_no, 0) DESC
