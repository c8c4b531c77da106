WITH counts AS (
    SELECT c.card_type, count(*) AS payment_count, count(*) FILTER (p.status = 'overdue') AS overdue_count
    FROM (SELECT DISTINCT * FROM payments) p
    JOIN fees f ON f.fee_id = p.fee_id
    JOIN cards c ON c.card_id = f.card_id
    JOIN lookups t ON t.kind = 'card_type' AND t.code = c.card_type
    GROUP BY ALL
)
SELECT *, (((20000 * overdue_count + payment_count) // (2 * payment_count)) * 0.01)::DECIMAL(5, 2) AS overdue_percent
FROM counts
