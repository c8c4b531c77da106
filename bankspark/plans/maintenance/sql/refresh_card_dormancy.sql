SELECT card_id, status AS old_status,
    CASE WHEN last_paid_at > '2024-12-30' THEN 'active' ELSE 'inactive' END AS new_status, last_paid_at
FROM cards
LEFT JOIN (SELECT card_id, max(paid_at) AS last_paid_at FROM payments JOIN fees USING (fee_id) GROUP BY 1)
    USING (card_id)
WHERE status IN ('active', 'inactive') AND status != new_status
