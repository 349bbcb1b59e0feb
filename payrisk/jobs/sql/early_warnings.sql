-- Scheduled repayments due in a calendar month in which the client defaulted before.
WITH d AS {{client_month_defaults}}, k AS {{fct_clients_risks}},
s AS (SELECT *, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS due_datetime FROM scheduled_payments)
SELECT s.transaction_id, s.contract_id, s.client_id, s.due_datetime, CASE WHEN isnan(s.payment_amt) THEN NULL ELSE s.payment_amt END AS payment_amt,
    d.defaults AS defaults_in_month, k.risk_level,
    CASE k.risk_level WHEN 'Low' THEN 'Maintain relationship' WHEN 'Medium' THEN 'Preventive intervention' ELSE 'Immediate intervention' END AS action
FROM s JOIN d ON s.client_id = d.client_id AND month(s.due_datetime) = d.month JOIN k ON k.client_id = s.client_id
