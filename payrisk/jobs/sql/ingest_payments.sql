-- One line per transaction, NaN amounts as NULL, epoch seconds as a zone-less timestamp.
SELECT DISTINCT ON (transaction_id)
    transaction_id, contract_id, client_id,
    CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt,
    payment_code,
    make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime
FROM payments
