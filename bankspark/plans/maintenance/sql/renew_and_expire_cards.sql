SELECT card_id, expires_on AS old_expires_on, (expires_on + INTERVAL 3 YEARS)::DATE AS new_expires_on,
    status AS old_status, CASE WHEN new_expires_on <= '2025-06-30' THEN 'expired' ELSE status END AS new_status
FROM cards
WHERE expires_on <= '2025-09-30'
