WITH p AS (SELECT fee_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
b AS (SELECT fee_id, sum(amount_paid) AS credited FROM fee_bills GROUP BY 1)
SELECT fee_id, card_id, customer_id, status, total_amount, coalesce(paid, 0)::DECIMAL(28, 2) AS paid_total,
    credited::DECIMAL(28, 2) AS credited_total, status = 'pending' AND due_on < '2025-06-30' AS past_due,
    past_due AND due_on >= '2025-03-30' AS recently_due, past_due AND paid IS NULL AS untouched
FROM fees LEFT JOIN p USING (fee_id) LEFT JOIN b USING (fee_id)
