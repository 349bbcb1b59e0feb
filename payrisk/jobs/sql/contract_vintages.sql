-- Contracts by the month of their earliest payment: how many have defaulted by each month on book.
WITH p AS (SELECT DISTINCT ON (transaction_id) transaction_id, contract_id, client_id, CASE WHEN isnan(payment_amt) THEN NULL ELSE payment_amt END AS payment_amt, payment_code, make_timestamp(CAST(transaction_date AS BIGINT) * 1000000) AS transaction_datetime FROM payments),
r AS (SELECT contract_id, payment_amt, payment_code = 'DEFAULT' AS missed, date_trunc('month', transaction_datetime) AS m FROM p
    WHERE contract_id IS NOT NULL AND transaction_datetime IS NOT NULL),
v AS (SELECT contract_id, min(m) AS vintage FROM r GROUP BY 1),
b AS (SELECT v.vintage, r.*, date_diff('month', v.vintage, r.m) AS months_on_book FROM r JOIN v USING (contract_id)),
points AS (SELECT DISTINCT vintage, months_on_book FROM b)
SELECT CAST(k.vintage AS DATE) AS vintage, CAST(k.months_on_book AS INTEGER) AS months_on_book,
    (SELECT count(*) FROM v WHERE v.vintage = k.vintage) AS contracts,
    count(DISTINCT b.contract_id) FILTER (WHERE b.missed) AS defaulted_contracts,
    count(DISTINCT b.contract_id) FILTER (WHERE b.missed) / (SELECT count(*) FROM v WHERE v.vintage = k.vintage) AS default_share,
    CAST(COALESCE(SUM(CAST(b.payment_amt AS DECIMAL(28, 8))) FILTER (WHERE b.missed), 0) AS DOUBLE) AS defaulted_amount
FROM points k JOIN b ON b.vintage = k.vintage AND b.months_on_book <= k.months_on_book GROUP BY k.vintage, k.months_on_book
