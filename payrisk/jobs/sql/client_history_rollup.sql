-- Prior history rolled up per client: transactions, summed and averaged prior amounts, summed counts, largest prior default count.
WITH f AS (
WITH p AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id,
        CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code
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
    SELECT *, (u - ((u % d) + d) % d) // d AS fq, ((u % d) + d) % d AS fr FROM q WHERE n_amt > 0)
SELECT
    md5(concat_ws('-',
        coalesce(CAST(p.transaction_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(p.contract_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(p.client_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS clients_payments_id,
    p.transaction_id, p.contract_id, p.client_id, p.payment_amt,
    CAST(round_even(COALESCE(q.s, 0), 2) AS DOUBLE) AS total_amount_paid_before,
    COALESCE(CAST(m.fq + CASE WHEN 2 * m.fr > m.d OR (2 * m.fr = m.d AND m.fq % 2 <> 0) THEN 1 ELSE 0 END AS DOUBLE) / 100, 0)
        AS avg_amount_per_transaction_before,
    COALESCE(q.n_paid, 0) AS num_payments_before,
    COALESCE(q.n_con, 0) AS num_contracts_before,
    COALESCE(q.n_def, 0) AS num_defaults_before
FROM p LEFT JOIN q ON p.transaction_id = q.transaction_id
LEFT JOIN m ON p.transaction_id = m.transaction_id
),
g AS (
    SELECT client_id, count(*) AS transactions,
        SUM(CAST(total_amount_paid_before AS DECIMAL(28, 8))) AS tot,
        CAST(SUM(CAST(avg_amount_per_transaction_before AS DECIMAL(28, 8))) * 100000000 AS HUGEINT) AS u,
        CAST(count(avg_amount_per_transaction_before) AS HUGEINT) * 1000000 AS d,
        sum(num_payments_before) AS payment_frequency, sum(num_contracts_before) AS num_contracts_before,
        max(num_defaults_before) AS max_num_defaults_before
    FROM f WHERE client_id IS NOT NULL GROUP BY client_id),
r AS (SELECT *, (u - ((u % d) + d) % d) // d AS fq, ((u % d) + d) % d AS fr FROM g)
SELECT client_id, transactions, CAST(round_even(tot, 2) AS DOUBLE) AS total_amount_paid,
    CAST(fq + CASE WHEN 2 * fr > d OR (2 * fr = d AND fq % 2 <> 0) THEN 1 ELSE 0 END AS DOUBLE) / 100 AS avg_amount_per_transaction,
    payment_frequency, num_contracts_before, max_num_defaults_before
FROM r
