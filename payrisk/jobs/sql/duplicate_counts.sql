-- Lines beyond the first in each group of equal lines.
SELECT 'payments_all_columns' AS check_name, (SELECT count(*) FROM payments) - (SELECT count(*) FROM (
    SELECT DISTINCT transaction_id, contract_id, client_id, transaction_date, payment_amt, payment_code FROM payments)) AS duplicates
UNION ALL SELECT 'payments_transaction_id', (SELECT count(*) FROM payments) - (SELECT count(DISTINCT transaction_id) FROM payments)
UNION ALL SELECT 'clients_all_columns', (SELECT count(*) FROM client_entities) - (SELECT count(*) FROM (
    SELECT DISTINCT client_id, entity_type, entity_year_established FROM client_entities))
UNION ALL SELECT 'clients_client_id', (SELECT count(*) FROM client_entities) - (SELECT count(DISTINCT client_id) FROM client_entities)
