-- The analysts' profile: totals rounded to cents, run-month (July) flags, log score, interpolated tier cuts.
WITH p AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id,
        CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code
    FROM payments),
c AS (
    SELECT client_id, entity_type, CAST(2025 - entity_year_established AS INTEGER) AS entity_age
    FROM (SELECT *, row_number() OVER (PARTITION BY client_id
            ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities)
    WHERE rn = 1),
t AS (
    SELECT client_id,
        COALESCE(SUM(CAST(payment_amt AS DECIMAL(28, 8))) FILTER (WHERE payment_code <> 'DEFAULT'), 0) AS paid_s,
        count(payment_amt) FILTER (WHERE payment_code <> 'DEFAULT') AS paid_n,
        COUNT(DISTINCT contract_id) AS num_contracts,
        count(*) FILTER (WHERE payment_code = 'DEFAULT') AS num_defaults,
        COALESCE(SUM(CAST(payment_amt AS DECIMAL(28, 8))) FILTER (WHERE payment_code = 'DEFAULT'), 0) AS dflt_s
    FROM p WHERE client_id IS NOT NULL GROUP BY client_id),
m AS (
    SELECT *, CAST(paid_s * 100000000 AS HUGEINT) AS u, CAST(paid_n AS HUGEINT) * 1000000 AS d FROM t),
r AS (
    SELECT *, (u - ((u % d) + d) % d) // d AS fq, ((u % d) + d) % d AS fr FROM m WHERE paid_n > 0),
k AS (
    SELECT t.client_id, c.entity_type, c.entity_age,
        CAST(round_even(t.paid_s, 2) AS DOUBLE) AS total_amount_paid,
        CAST(r.fq + CASE WHEN 2 * r.fr > r.d OR (2 * r.fr = r.d AND r.fq % 2 <> 0) THEN 1 ELSE 0 END AS DOUBLE) / 100
            AS avg_amount_per_transaction,
        t.paid_n AS num_payments, t.num_contracts, t.num_defaults,
        CAST(round_even(t.dflt_s, 2) AS DOUBLE) AS total_defaulted_amount,
        CASE WHEN rr.entity_type IS NOT NULL THEN CASE WHEN list_contains(rr.risky_months, 7) THEN 1 ELSE 0 END END AS in_risky_month,
        CASE WHEN rr.entity_type IS NOT NULL THEN CASE WHEN list_contains(rr.risky_ages, c.entity_age) THEN 1 ELSE 0 END END AS in_risky_age,
        rr.type_weight AS risky_business_types
    FROM t JOIN c ON t.client_id = c.client_id
    LEFT JOIN r ON t.client_id = r.client_id
    LEFT JOIN risk_rules rr ON rr.entity_type = c.entity_type),
s AS (
    SELECT *,
        CASE WHEN total_amount_paid + 1 > 0 AND avg_amount_per_transaction + 1 > 0 AND total_defaulted_amount + 1 > 0 THEN
            5 * (num_defaults + in_risky_month + in_risky_age + risky_business_types) + 38
            - ln(total_amount_paid + 1) - ln(avg_amount_per_transaction + 1) - ln(total_defaulted_amount + 1)
        END AS risk_score
    FROM k),
l AS (SELECT *, CASE WHEN risk_score + 1 > 0 THEN ln(risk_score + 1) END AS log_risk_score FROM s),
q AS (
    SELECT quantile_cont(log_risk_score, 0.35) AS q1, quantile_cont(log_risk_score, 0.75) AS q2,
        quantile_cont(log_risk_score, 0.9) AS q3
    FROM l WHERE log_risk_score IS NOT NULL)
SELECT l.client_id, l.entity_type, l.entity_age, l.total_amount_paid, l.avg_amount_per_transaction, l.num_payments,
    l.num_contracts, l.num_defaults, l.total_defaulted_amount, l.in_risky_month, l.in_risky_age,
    l.risky_business_types, l.risk_score, l.log_risk_score,
    CASE WHEN l.log_risk_score IS NULL OR l.log_risk_score <= 0 THEN NULL
         WHEN l.log_risk_score <= q.q1 THEN 'Low'
         WHEN l.log_risk_score <= q.q2 THEN 'Medium'
         WHEN l.log_risk_score <= q.q3 THEN 'High'
         ELSE 'Critical' END AS risk_level
FROM l CROSS JOIN q
