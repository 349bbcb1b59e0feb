-- Non-null, null and distinct non-null counts of every file column.
SELECT 'payments' AS table_name, 'transaction_id' AS column_name, 'bigint' AS data_type, count(transaction_id) AS non_null, count(*) - count(transaction_id) AS nulls, count(DISTINCT transaction_id) AS distinct_values FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'contract_id' AS column_name, 'bigint' AS data_type, count(contract_id) AS non_null, count(*) - count(contract_id) AS nulls, count(DISTINCT contract_id) AS distinct_values FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'client_id' AS column_name, 'bigint' AS data_type, count(client_id) AS non_null, count(*) - count(client_id) AS nulls, count(DISTINCT client_id) AS distinct_values FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'transaction_date' AS column_name, 'bigint' AS data_type, count(transaction_date) AS non_null, count(*) - count(transaction_date) AS nulls, count(DISTINCT transaction_date) AS distinct_values FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_amt' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END) AS non_null, count(*) - count(CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END) AS nulls, count(DISTINCT CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END) AS distinct_values FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_code' AS column_name, 'string' AS data_type, count(payment_code) AS non_null, count(*) - count(payment_code) AS nulls, count(DISTINCT payment_code) AS distinct_values FROM payments
UNION ALL
SELECT 'client_entities' AS table_name, 'client_id' AS column_name, 'bigint' AS data_type, count(client_id) AS non_null, count(*) - count(client_id) AS nulls, count(DISTINCT client_id) AS distinct_values FROM client_entities
UNION ALL
SELECT 'client_entities' AS table_name, 'entity_type' AS column_name, 'string' AS data_type, count(entity_type) AS non_null, count(*) - count(entity_type) AS nulls, count(DISTINCT entity_type) AS distinct_values FROM client_entities
UNION ALL
SELECT 'client_entities' AS table_name, 'entity_year_established' AS column_name, 'int' AS data_type, count(entity_year_established) AS non_null, count(*) - count(entity_year_established) AS nulls, count(DISTINCT entity_year_established) AS distinct_values FROM client_entities
