-- Each scheduled repayment with its own probability: the client's past, weighed with 20 transactions at the month's rate.
WITH p AS (SELECT DISTINCT ON (transaction_id) client_id, payment_code IS NOT DISTINCT FROM 'DEFAULT' AS bad,
    month(make_timestamp(CAST(transaction_date AS BIGINT) * 1000000)) AS season FROM payments),
due AS (SELECT client_id, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS due_time,
    CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS amount FROM scheduled_payments),
overall AS (SELECT COALESCE(AVG(CAST(bad AS INT)), 0) AS rate FROM p),
scored AS (SELECT d.*, (SELECT risk_level FROM {{fct_clients_risks}} k WHERE k.client_id = d.client_id) AS tier,
    (COALESCE(s.bad, 0) + 20 * o.rate) / (COALESCE(s.n, 0) + 20) AS seasonal, COALESCE(c.bad, 0) AS bad, COALESCE(c.n, 0) AS n
    FROM due d CROSS JOIN overall o
    LEFT JOIN (SELECT season, count(*) AS n, count(*) FILTER (WHERE bad) AS bad FROM p GROUP BY season) s ON s.season = month(d.due_time)
    LEFT JOIN (SELECT client_id, count(*) AS n, count(*) FILTER (WHERE bad) AS bad FROM p GROUP BY client_id) c ON c.client_id = d.client_id),
rows AS (SELECT *, (bad + 20 * seasonal) / (n + 20) AS probability FROM scored)
SELECT CAST(date_trunc('month', due_time) AS DATE) AS month, COALESCE(tier, 'Unscored') AS risk_level, count(*) AS payments_due,
    CAST(COALESCE(SUM(CAST(amount AS DECIMAL(28, 8))), 0) AS DOUBLE) AS amount_due,
    SUM(probability) AS expected_defaults, COALESCE(SUM(probability * amount), 0) AS expected_loss
FROM rows GROUP BY ALL
