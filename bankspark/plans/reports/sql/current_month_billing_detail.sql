SELECT b.bill_id, a.account_id, o.customer_id, o.full_name, c.card_number, t.title AS type_title, c.brand,
    c.card_level, b.amount_due, b.amount_paid, b.status
FROM fee_bills b
JOIN fees f ON f.fee_id = b.fee_id
JOIN cards c ON c.card_id = f.card_id
JOIN lookups t ON t.kind = 'card_type' AND t.code = c.card_type
JOIN (SELECT card_id, account_id FROM cards UNION SELECT card_id, second_account_id FROM cards) l
    ON l.card_id = c.card_id
JOIN accounts a ON a.account_id = l.account_id
JOIN customers o ON o.customer_id = a.customer_id
WHERE b.cutoff_on BETWEEN '2025-06-01' AND '2025-06-30'
ORDER BY type_title, c.card_number, 1, 2
