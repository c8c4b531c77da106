WITH entries AS (
    SELECT card_id, fee_id AS granted_fee_id, generate_subscripts(applied_discounts, 1)::INT AS entry_no,
        unnest(applied_discounts) AS entry
    FROM fees
)
SELECT fee_id, granted_fee_id, entry_no, account_id, a.customer_id, base_amount, entry.discount_code,
    entry.amount AS discount_amount
FROM fees
JOIN entries USING (card_id)
JOIN (SELECT card_id, account_id FROM cards UNION SELECT card_id, second_account_id FROM cards) USING (card_id)
JOIN accounts a USING (account_id)
