SELECT card_id, status AS old_status, 'blocked' AS new_status, balance
FROM cards
WHERE status = 'active' AND balance < 0
