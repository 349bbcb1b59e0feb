-- Payment transactions failing a data-dictionary check, with the sorted list of reasons.
WITH g AS (
    SELECT transaction_id, count(*) AS copies, any_value(contract_id) AS contract_id, any_value(client_id) AS client_id,
        any_value(transaction_date) AS transaction_date, any_value(payment_amt) AS payment_amt,
        any_value(payment_code) AS payment_code
    FROM payments GROUP BY transaction_id),
k AS (SELECT DISTINCT client_id FROM client_entities),
r AS (
    SELECT g.transaction_id, g.copies, list_sort(list_filter([
        CASE WHEN g.copies > 1 THEN 'repeated' END,
        CASE WHEN g.contract_id IS NULL THEN 'null_contract_id' END,
        CASE WHEN g.client_id IS NULL THEN 'null_client_id' END,
        CASE WHEN g.transaction_date IS NULL THEN 'null_transaction_date' END,
        CASE WHEN g.payment_amt IS NULL THEN 'null_payment_amt' END,
        CASE WHEN isnan(g.payment_amt) THEN 'nan_payment_amt' END,
        CASE WHEN NOT isnan(g.payment_amt) AND g.payment_amt < 0 THEN 'negative_payment_amt' END,
        CASE WHEN g.payment_code IS NULL THEN 'null_payment_code' END,
        CASE WHEN g.payment_code IS NOT NULL AND g.payment_code NOT IN ('PAYMENT', 'DEFAULT') THEN 'bad_payment_code' END,
        CASE WHEN g.client_id IS NOT NULL AND k.client_id IS NULL THEN 'unknown_client' END], lambda x: x IS NOT NULL)) AS reasons
    FROM g LEFT JOIN k ON g.client_id = k.client_id)
SELECT transaction_id, copies, reasons FROM r WHERE len(reasons) > 0
