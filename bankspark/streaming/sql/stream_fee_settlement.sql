SELECT fee_id, count(*) AS payment_count, sum(amount)::DECIMAL(28, 2) AS paid_total,
    CASE WHEN paid_total >= total_amount THEN 'paid' ELSE f.status END AS status
FROM (SELECT DISTINCT payment_id, fee_id, amount FROM payments WHERE amount > 0) JOIN fees f USING (fee_id)
GROUP BY fee_id, total_amount, f.status
