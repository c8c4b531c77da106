SELECT fee_id, customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, fee_id) AS place,
    total_amount, installment_count, created_at
FROM fees JOIN customers USING (customer_id)
WHERE customer_id IN (SELECT customer_id FROM payments WHERE status = 'pending')
