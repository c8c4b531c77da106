WITH entries AS (
    SELECT card_id, fee_id, base_amount, generate_subscripts(applied_discounts, 1) AS entry_no,
        unnest(applied_discounts, recursive := true)
    FROM fees
)
SELECT discount_code,
    row_number() OVER (PARTITION BY discount_code ORDER BY applied_at DESC, fee_id, entry_no)::INT AS place,
    fee_id, applied_at, card_number, full_name, base_amount, amount AS discount_amount,
    (base_amount - amount)::DECIMAL(18, 2) AS net_amount
FROM entries JOIN cards USING (card_id) JOIN customers USING (customer_id)
WHERE applied_at IS NOT NULL
QUALIFY place <= 5
