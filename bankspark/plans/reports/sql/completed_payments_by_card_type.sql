WITH totals AS (
    SELECT c.card_type, t.title AS type_title, count(*) AS payment_count, sum(p.amount)::DECIMAL(28, 2) AS paid_total
    FROM (SELECT DISTINCT * FROM payments) p
    JOIN fees f ON f.fee_id = p.fee_id
    JOIN cards c ON c.card_id = f.card_id
    JOIN lookups t ON t.kind = 'card_type' AND t.code = c.card_type
    WHERE p.status = 'completed'
    GROUP BY ALL
)
SELECT *,
    (sign(paid_total) * (((abs(paid_total) * 200)::HUGEINT + payment_count) // (2 * payment_count)) * 0.01)
        ::DECIMAL(18, 2) AS mean_payment
FROM totals
