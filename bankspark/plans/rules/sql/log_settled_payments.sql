WITH latest AS (
    SELECT customer_id, fee_id, installment_count FROM fees
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, fee_id) = 1
)
SELECT change_id, payment_id,
    CASE WHEN customer_id IS NULL THEN 'unknown_payment'
        WHEN f.fee_id IS NULL THEN 'no_fee' ELSE 'logged' END AS outcome,
    f.fee_id, (amount::DECIMAL(28, 2) * installment_count)::DECIMAL(28, 2) AS logged_amount,
    CASE WHEN outcome = 'logged' THEN p.paid_at END AS paid_at
FROM (SELECT DISTINCT * FROM row_changes)
LEFT JOIN (SELECT DISTINCT * FROM payments) p USING (payment_id)
LEFT JOIN latest f USING (customer_id)
WHERE entity = 'payment' AND new_status = 'completed' AND old_status != 'completed'
