-- Alerts: each default line (once per transaction) of a client the risk table tiers High or Critical.
WITH risks AS (
WITH p AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id,
        CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code,
        make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS ts
    FROM payments),
c AS (
    SELECT client_id, entity_type, CAST(2025 - entity_year_established AS INTEGER) AS entity_age
    FROM (SELECT *, row_number() OVER (PARTITION BY client_id
            ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities)
    WHERE rn = 1),
t AS (
    SELECT client_id,
        CAST(COALESCE(SUM(CAST(payment_amt AS DECIMAL(28, 8))) FILTER (WHERE payment_code <> 'DEFAULT'), 0) AS DOUBLE) AS total_amount_paid,
        CAST(AVG(CAST(payment_amt AS DECIMAL(28, 8))) FILTER (WHERE payment_code <> 'DEFAULT') AS DOUBLE) AS avg_amount_per_transaction,
        COUNT(*) FILTER (WHERE payment_code <> 'DEFAULT') AS num_payments,
        COUNT(DISTINCT contract_id) AS num_contracts,
        COUNT(*) FILTER (WHERE payment_code = 'DEFAULT') AS num_defaults,
        CAST(COALESCE(SUM(CAST(payment_amt AS DECIMAL(28, 8))) FILTER (WHERE payment_code = 'DEFAULT'), 0) AS DOUBLE) AS total_defaulted_amount
    FROM p WHERE client_id IS NOT NULL GROUP BY client_id),
mf AS (
    SELECT p.client_id, MAX(CASE WHEN list_contains(r.risky_months, CAST(month(p.ts) AS INTEGER)) THEN 1 ELSE 0 END) AS m
    FROM p JOIN c ON p.client_id = c.client_id JOIN risk_rules r ON r.entity_type = c.entity_type
    GROUP BY p.client_id),
s AS (
    SELECT t.*,
        CASE WHEN t.total_amount_paid + 1 > 0 AND t.avg_amount_per_transaction + 1 > 0 AND t.total_defaulted_amount + 1 > 0 THEN
            5 * t.num_defaults + t.total_defaulted_amount / 1000 + 38
            - ln(t.total_amount_paid + 1) - ln(t.avg_amount_per_transaction + 1) - ln(t.total_defaulted_amount + 1)
            + 5 * (COALESCE(mf.m, 0)
                   + CASE WHEN list_contains(r.risky_ages, c.entity_age) THEN 1 ELSE 0 END
                   + COALESCE(r.type_weight, 0))
        END AS risk_score
    FROM t LEFT JOIN c ON t.client_id = c.client_id
    LEFT JOIN risk_rules r ON r.entity_type = c.entity_type
    LEFT JOIN mf ON mf.client_id = t.client_id),
ranked AS (
    SELECT risk_score, row_number() OVER (ORDER BY risk_score) AS rn, count(*) OVER () AS n
    FROM s WHERE risk_score IS NOT NULL),
cuts AS (
    SELECT max(CASE WHEN rn = greatest(ceil(0.35 * n), 1) THEN risk_score END) AS c1,
           max(CASE WHEN rn = greatest(ceil(0.75 * n), 1) THEN risk_score END) AS c2,
           max(CASE WHEN rn = greatest(ceil(0.90 * n), 1) THEN risk_score END) AS c3
    FROM ranked)
SELECT s.client_id, s.total_amount_paid, s.avg_amount_per_transaction, s.num_payments, s.num_contracts,
    s.num_defaults, s.total_defaulted_amount, s.risk_score,
    CASE WHEN s.risk_score <= cuts.c1 THEN 'Low'
         WHEN s.risk_score <= cuts.c2 THEN 'Medium'
         WHEN s.risk_score <= cuts.c3 THEN 'High'
         ELSE 'Critical' END AS risk_level
FROM s CROSS JOIN cuts
),
p AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, client_id,
        make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime,
        CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code
    FROM payments)
SELECT p.transaction_id, p.client_id, p.transaction_datetime, p.payment_amt, risks.risk_level, risks.risk_score
FROM p JOIN risks ON p.client_id = risks.client_id
WHERE p.payment_code = 'DEFAULT' AND risks.risk_level IN ('High', 'Critical')
