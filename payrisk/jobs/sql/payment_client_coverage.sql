-- Clients in payments against clients in the file.
WITH pc AS (SELECT DISTINCT client_id FROM payments WHERE client_id IS NOT NULL),
fc AS (SELECT DISTINCT client_id FROM client_entities)
SELECT
    (SELECT count(*) FROM pc) AS clients_with_payments,
    (SELECT count(*) FROM fc) AS clients_in_file,
    (SELECT count(*) FROM pc WHERE client_id NOT IN (SELECT client_id FROM fc)) AS payment_clients_not_in_file,
    (SELECT count(*) FROM fc WHERE client_id NOT IN (SELECT client_id FROM pc)) AS file_clients_without_payments,
    (SELECT count(DISTINCT transaction_id) FROM payments
        WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM fc)) AS orphan_transactions,
    (SELECT count(DISTINCT transaction_id) FROM payments WHERE client_id IS NULL) AS null_client_transactions
