-- Streamed payment lines stored once per transaction (the rows of the batch load).
SELECT DISTINCT ON (transaction_id)
    transaction_id, contract_id, client_id,
    CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt,
    payment_code,
    make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime
FROM payments
