-- Versions of each transaction: lines that differ from the line before them, original line first.
WITH l AS (
    SELECT DISTINCT * FROM (
        SELECT *, NULL::INTEGER AS delivery_no FROM payments UNION ALL SELECT * FROM payment_deliveries)),
n AS (
    SELECT transaction_id, delivery_no, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt,
        payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime,
        row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_no NULLS FIRST) AS i FROM l),
d AS (
    SELECT a.*, CASE WHEN a.i = 1 THEN [] ELSE list_filter([
        CASE WHEN a.client_id IS DISTINCT FROM b.client_id THEN 'client_id' END,
        CASE WHEN a.contract_id IS DISTINCT FROM b.contract_id THEN 'contract_id' END,
        CASE WHEN a.payment_amt IS DISTINCT FROM b.payment_amt THEN 'payment_amt' END,
        CASE WHEN a.payment_code IS DISTINCT FROM b.payment_code THEN 'payment_code' END,
        CASE WHEN a.transaction_datetime IS DISTINCT FROM b.transaction_datetime THEN 'transaction_datetime' END], lambda x: x IS NOT NULL) END AS changed_columns
    FROM n a LEFT JOIN n b ON a.transaction_id = b.transaction_id AND b.i = a.i - 1),
v AS (SELECT * FROM d WHERE i = 1 OR len(changed_columns) > 0)
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS version, delivery_no, lead(delivery_no) OVER w AS replaced_by,
    contract_id, client_id, payment_amt, payment_code, transaction_datetime, changed_columns
FROM v WINDOW w AS (PARTITION BY transaction_id ORDER BY i)
