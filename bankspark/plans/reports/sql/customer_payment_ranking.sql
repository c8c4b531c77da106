SELECT customer_id, full_name, sum(amount)::DECIMAL(28, 2) AS completed_total,
    row_number() OVER (ORDER BY sum(amount) DESC, customer_id) AS place
FROM customers JOIN (SELECT DISTINCT * FROM payments WHERE status = 'completed') USING (customer_id)
GROUP BY 1, 2
