SELECT card_id, status AS old_status,
    CASE WHEN expires_on < '2025-06-30' AND (status IS NOT NULL OR n > 3) THEN 'expired'
        WHEN n > 3 OR (status = 'active' AND balance < 0) THEN 'blocked' ELSE status END AS new_status,
    coalesce(n, 0) AS overdue_fees, pin_set_on IS NULL AS needs_pin
FROM cards LEFT JOIN (SELECT card_id, count(*) AS n FROM fees WHERE status = 'overdue' GROUP BY 1) USING (card_id)
