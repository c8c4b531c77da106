SELECT change_id, payment_id,
    row_number() OVER (PARTITION BY payment_id ORDER BY changed_at, change_id)::INT AS step_no,
    changed_at, old_status, new_status, p.customer_id, p.account_id, amount, paid_at, pay_method
FROM (SELECT DISTINCT * FROM row_changes WHERE entity = 'payment')
JOIN (SELECT DISTINCT * FROM payments) p USING (payment_id)
