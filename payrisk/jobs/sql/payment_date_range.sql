-- First and last payment time and dated transactions.
SELECT min(make_timestamp(transaction_date * 1000000)) AS first_payment,
    max(make_timestamp(transaction_date * 1000000)) AS last_payment,
    count(DISTINCT transaction_id) AS transactions
FROM payments WHERE transaction_date IS NOT NULL
