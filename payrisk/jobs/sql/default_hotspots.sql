-- The twenty groups of type, age, month and earlier defaults with the highest default rates.
WITH a AS (SELECT *, CAST(month(transaction_datetime) AS INTEGER) AS month, CAST(num_defaults_before > 0 AS INTEGER) AS defaulted_before FROM {{analysis_table}}),
g AS (SELECT entity_type, entity_age, month, defaulted_before, count(*) AS transactions, count(DISTINCT client_id) AS clients,
        count(*) FILTER (WHERE payment_code = 'DEFAULT') AS defaults, defaults / transactions AS default_rate
    FROM a GROUP BY CUBE (entity_type, entity_age, month, defaulted_before)
    HAVING count(DISTINCT client_id) >= 30 AND grouping(entity_type, entity_age, month, defaulted_before) < 15
        AND (grouping(entity_type) = 1 OR entity_type IS NOT NULL) AND (grouping(entity_age) = 1 OR entity_age IS NOT NULL)
        AND (grouping(month) = 1 OR month IS NOT NULL))
SELECT CAST(row_number() OVER (ORDER BY default_rate DESC, transactions DESC, entity_type NULLS FIRST, entity_age NULLS FIRST, month NULLS FIRST, defaulted_before NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT 20
