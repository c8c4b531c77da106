WITH p AS (SELECT DISTINCT * FROM payments),
links AS (
    SELECT card_type, account_id, customer_id
    FROM (SELECT card_type, account_id FROM cards UNION SELECT card_type, second_account_id FROM cards)
    JOIN accounts USING (account_id)
),
on_fees AS (
    SELECT c.card_type, count(*) AS n, sum(p.amount) AS paid, min(paid_at) AS first_paid_at,
        max(paid_at) AS last_paid_at
    FROM p JOIN fees f ON f.fee_id = p.fee_id JOIN cards c ON c.card_id = f.card_id
    GROUP BY 1
),
on_credit AS (
    SELECT card_type, count(*) AS n, sum(amount) AS paid
    FROM p JOIN links USING (account_id)
    WHERE status = 'completed' AND payment_type = 'credit'
    GROUP BY 1
)
SELECT t.code AS card_type, coalesce(f.n, 0) AS fee_payments, coalesce(c.n, 0) AS credit_payments,
    coalesce(f.n, 0) + coalesce(c.n, 0) AS all_payments,
    (coalesce(f.paid, 0) + coalesce(c.paid, 0))::DECIMAL(28, 2) AS paid_total,
    (SELECT count(DISTINCT customer_id) FROM links WHERE links.card_type = t.code) AS holders,
    first_paid_at, last_paid_at
FROM lookups t
LEFT JOIN on_fees f ON f.card_type = t.code
LEFT JOIN on_credit c ON c.card_type = t.code
WHERE t.kind = 'card_type' AND t.active
