SELECT fee_id, (SELECT coalesce(max(bill_id), 0) FROM fee_bills) + row_number() OVER (ORDER BY fee_id) AS bill_id,
    base_amount AS billed_amount, base_amount AS amount_due, 0::DECIMAL(18, 2) AS amount_paid,
    DATE '2025-06-30' AS cutoff_on, DATE '2025-07-15' AS due_on, 'pending' AS status
FROM fees
WHERE active AND fee_id NOT IN (SELECT fee_id FROM fee_bills WHERE cutoff_on BETWEEN '2025-06-01' AND '2025-06-30')
