WITH entries AS (
    SELECT card_id, fee_id AS granted_fee_id, generate_subscripts(applied_discounts, 1)::INT AS entry_no,
        unnest(applied_discounts) AS entry
    FROM fees
)
SELECT row_number() OVER (ORDER BY created_at DESC, fee_id, granted_fee_id, entry_no)::INT AS place,
    fee_id, created_at, fee_type, base_amount, card_number, full_name, customer_type, granted_fee_id, entry_no,
    entry.discount_code, entry.amount AS discount_amount
FROM fees f
JOIN cards c ON c.card_id = f.card_id
JOIN customers h ON h.customer_id = c.customer_id
LEFT JOIN entries e ON e.card_id = f.card_id AND entry.applied_at >= created_at
WHERE created_at IS NOT NULL
QUALIFY place <= 10
