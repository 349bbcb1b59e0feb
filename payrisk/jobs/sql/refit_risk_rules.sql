-- Months and ages in which a type's default share is over 1.25 times its overall share, with 30 clients or more.
WITH a AS {{analysis_table}},
g AS (SELECT entity_type, count(*) AS n, count(*) FILTER (WHERE payment_code = 'DEFAULT') AS d FROM a GROUP BY 1),
m AS (SELECT entity_type, CAST(month(transaction_datetime) AS INTEGER) AS v, count(*) AS n, count(*) FILTER (WHERE payment_code = 'DEFAULT') AS d
    FROM a WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT client_id) >= 30),
y AS (SELECT entity_type, entity_age AS v, count(*) AS n, count(*) FILTER (WHERE payment_code = 'DEFAULT') AS d
    FROM a WHERE entity_age IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT client_id) >= 30)
SELECT r.entity_type,
    COALESCE((SELECT list(m.v ORDER BY m.v) FROM m JOIN g USING (entity_type) WHERE m.entity_type = r.entity_type AND 4 * m.d * g.n > 5 * g.d * m.n), []) AS risky_months,
    COALESCE((SELECT list(y.v ORDER BY y.v) FROM y JOIN g USING (entity_type) WHERE y.entity_type = r.entity_type AND 4 * y.d * g.n > 5 * g.d * y.n), []) AS risky_ages,
    r.type_weight
FROM risk_rules r
