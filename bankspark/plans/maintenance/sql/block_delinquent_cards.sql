SELECT card_id, status AS old_status, 'blocked' AS new_status, overdue_fees
FROM cards
JOIN (SELECT card_id, count(*) AS overdue_fees FROM fees WHERE status = 'overdue' GROUP BY 1) USING (card_id)
WHERE overdue_fees > 3 AND status IS DISTINCT FROM 'blocked'
