-- Analysis rows: each known client's payment with its prior history and the client's attributes.
WITH p AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id,
        CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code,
        make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime
    FROM payments),
h AS (
    SELECT r.transaction_id,
        SUM(CAST(e.payment_amt AS DECIMAL(28, 8))) FILTER (WHERE e.payment_code <> 'DEFAULT') AS s,
        COUNT(e.payment_amt) FILTER (WHERE e.payment_code <> 'DEFAULT') AS n_amt,
        COUNT(*) FILTER (WHERE e.payment_code <> 'DEFAULT') AS n_paid,
        COUNT(DISTINCT e.contract_id) FILTER (WHERE e.payment_code <> 'DEFAULT') AS n_con,
        COUNT(*) FILTER (WHERE e.payment_code = 'DEFAULT') AS n_def
    FROM p r JOIN p e ON e.client_id = r.client_id AND e.transaction_id < r.transaction_id
    GROUP BY r.transaction_id),
q AS (
    SELECT *,
        CAST(s * 100000000 AS HUGEINT) AS u,
        CAST(n_amt AS HUGEINT) * 1000000 AS d
    FROM h),
m AS (
    SELECT *, (u - ((u % d) + d) % d) // d AS fq, ((u % d) + d) % d AS fr FROM q WHERE n_amt > 0),
c AS (
    SELECT client_id, entity_type, entity_year_established, CAST(2025 - entity_year_established AS INTEGER) AS entity_age
    FROM (SELECT *, row_number() OVER (PARTITION BY client_id
            ORDER BY entity_year_established DESC NULLS LAST, source_line) AS rn FROM client_entities)
    WHERE rn = 1)
SELECT p.transaction_id, p.contract_id, p.client_id, p.payment_amt, p.payment_code, p.transaction_datetime,
    CAST(round_even(COALESCE(q.s, 0), 2) AS DOUBLE) AS total_amount_paid_before,
    COALESCE(CAST(m.fq + CASE WHEN 2 * m.fr > m.d OR (2 * m.fr = m.d AND m.fq % 2 <> 0) THEN 1 ELSE 0 END AS DOUBLE) / 100, 0)
        AS avg_amount_per_transaction_before,
    COALESCE(q.n_paid, 0) AS num_payments_before,
    COALESCE(q.n_con, 0) AS num_contracts_before,
    COALESCE(q.n_def, 0) AS num_defaults_before,
    c.entity_type, c.entity_year_established, c.entity_age
FROM p JOIN c ON p.client_id = c.client_id
LEFT JOIN q ON p.transaction_id = q.transaction_id
LEFT JOIN m ON p.transaction_id = m.transaction_id
