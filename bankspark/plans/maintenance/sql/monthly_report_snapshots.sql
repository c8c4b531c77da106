SELECT DATE '2025-06-30' AS snapshot_on, customer_id, waiting::DECIMAL(28, 2) AS pending_total,
    paid::DECIMAL(28, 2) AS payment_total, (SELECT sum(total_amount) FROM fees)::DECIMAL(28, 2) AS bank_fee_total
FROM (SELECT customer_id, sum(total_amount) AS waiting FROM fees WHERE status = 'pending' GROUP BY 1)
FULL JOIN (SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1)
    USING (customer_id)
