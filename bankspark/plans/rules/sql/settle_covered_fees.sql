WITH running AS (
    SELECT fee_id, payment_id, amount, status, sum(amount) OVER (PARTITION BY fee_id ORDER BY payment_id) AS so_far
    FROM (SELECT DISTINCT * FROM payments WHERE amount > 0)
)
SELECT fee_id, f.status AS old_status, min(payment_id) FILTER (so_far >= total_amount) AS settling_payment_id,
    sum(amount)::DECIMAL(28, 2) AS paid_total,
    coalesce(sum(amount) FILTER (p.status = 'completed'), 0)::DECIMAL(28, 2) AS completed_total
FROM fees f JOIN running p USING (fee_id)
WHERE f.status != 'paid'
GROUP BY 1, 2
HAVING settling_payment_id IS NOT NULL
