SELECT fee_id, card_id, due_on, status AS old_status, 'pending' AS new_status
FROM fees
WHERE due_on < '2025-06-30' AND status NOT IN ('paid', 'pending')
