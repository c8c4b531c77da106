SELECT card_id, status AS old_status, 'expired' AS new_status, expires_on
FROM cards
WHERE expires_on < '2025-06-30' AND status != 'expired'
