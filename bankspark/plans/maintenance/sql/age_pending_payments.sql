SELECT DISTINCT payment_id, customer_id, amount, paid_at, 'overdue' AS new_status
FROM payments
WHERE status = 'pending' AND paid_at < '2024-06-30'
