SELECT f.fee_id, f.card_id, f.fee_type, f.base_amount, f.total_amount, f.created_at, f.due_on, f.status,
    l.card_number, a.account_id, o.customer_id, o.full_name
FROM fees f
JOIN (SELECT DISTINCT card_id, card_number, unnest([account_id, second_account_id]) AS account_id FROM cards) l
    ON l.card_id = f.card_id
JOIN accounts a ON a.account_id = l.account_id
JOIN customers o ON o.customer_id = a.customer_id
