WITH linked AS (
    SELECT card_id, a.*
    FROM (SELECT card_id, account_id FROM cards UNION SELECT card_id, second_account_id FROM cards)
    JOIN accounts a USING (account_id)
)
SELECT c.card_id, a.account_id, c.card_number, t.title AS type_title, c.balance AS card_balance,
    a.balance AS account_balance, a.customer_id, o.full_name, o.phone
FROM cards c
LEFT JOIN lookups t ON t.kind = 'card_type' AND t.code = c.card_type
LEFT JOIN linked a ON a.card_id = c.card_id
LEFT JOIN customers o ON o.customer_id = a.customer_id
WHERE c.status = 'active'
ORDER BY o.full_name NULLS FIRST, 1, 2
