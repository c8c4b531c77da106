SELECT customer_type, count(*) AS customer_count, (SELECT count(*) FROM customers) AS all_customers,
    count(*) FILTER (last_paid_at < '2025-04-01') AS inactive_count,
    row_number() OVER (ORDER BY count(*) DESC, customer_type) = 1 AS most_common
FROM customers
LEFT JOIN (SELECT customer_id, max(paid_at) AS last_paid_at FROM payments GROUP BY 1) USING (customer_id)
GROUP BY 1
