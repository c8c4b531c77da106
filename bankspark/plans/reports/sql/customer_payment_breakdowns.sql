WITH p AS (SELECT DISTINCT * FROM payments),
filed AS (
    SELECT customer_id, 'pay_method' AS breakdown, lower(trim(pay_method, ' ')) AS bucket, amount FROM p
    UNION ALL
    SELECT customer_id, 'quarter', 'Q' || quarter(paid_at), amount FROM p WHERE year(paid_at) = 2025
    UNION ALL
    SELECT p.customer_id, 'fee_status', f.status, amount
    FROM p JOIN fees f USING (fee_id) WHERE paid_at >= '2025-03-30'
    UNION ALL
    SELECT p.customer_id, 'card_type', c.card_type, amount
    FROM p JOIN fees f USING (fee_id) JOIN cards c USING (card_id) WHERE year(paid_at) = 2024
)
SELECT customer_id, breakdown, bucket, sum(amount)::DECIMAL(28, 2) AS paid_total FROM filed GROUP BY ALL
