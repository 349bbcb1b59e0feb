-- Clients by falling risk score with their scheduled repayments.
WITH k AS {{fct_clients_risks}},
s AS (SELECT client_id, count(*) AS due_payments, CAST(COALESCE(SUM(CAST(payment_amt AS DECIMAL(28, 8))) FILTER (WHERE NOT isnan(payment_amt)), 0) AS DOUBLE) AS due_amount
    FROM scheduled_payments GROUP BY 1)
SELECT row_number() OVER (ORDER BY round(risk_score, 6) DESC NULLS LAST, client_id) AS rank, client_id, risk_score, risk_level,
    COALESCE(due_payments, 0) AS due_payments, COALESCE(due_amount, 0.0) AS due_amount
FROM k LEFT JOIN s USING (client_id)
