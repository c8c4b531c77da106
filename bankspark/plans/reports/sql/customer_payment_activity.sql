SELECT customer_id, full_name, phone, email, count(payment_id) = 0 AS never_paid,
    sum(amount)::DECIMAL(28, 2) AS paid_total,
    coalesce(sum(amount) FILTER (status = 'completed'), 0)::DECIMAL(28, 2) AS completed_total,
    round(completed_total * 0.2, 2)::DECIMAL(28, 2) AS completed_share,
    coalesce(sum(len(alerts)), 0)::BIGINT AS alert_count
FROM customers LEFT JOIN (SELECT DISTINCT * FROM payments) USING (customer_id)
GROUP BY 1, 2, 3, 4
