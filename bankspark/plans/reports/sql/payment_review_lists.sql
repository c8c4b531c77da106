WITH p AS (
    SELECT DISTINCT payment_id, customer_id, full_name, amount, paid_at, dayname(paid_at) AS day_name, status
    FROM payments JOIN customers USING (customer_id)
)
SELECT 'weekend' AS list_name, * EXCLUDE (status) FROM p WHERE day_name IN ('Saturday', 'Sunday')
UNION ALL
SELECT 'recent_pending', * EXCLUDE (status) FROM p WHERE status = 'pending' AND paid_at >= '2025-03-30'
