WITH delivered (table_name, row_id, amount) AS (
    SELECT 'payments', payment_id, amount FROM payments
    UNION ALL SELECT 'card_movements', movement_id, amount FROM card_movements
    UNION ALL SELECT 'transfers', transfer_id, amount FROM transfers
    UNION ALL SELECT 'row_changes', change_id, NULL FROM row_changes
    UNION ALL SELECT 'requests', request_id, amount FROM requests
)
SELECT 1 AS delivery_no, table_name, coalesce(sum(copies), 0)::BIGINT AS rows_delivered, count(row_id) AS rows_added,
    0::BIGINT AS rows_late, count(row_id) AS rows_stored, sum(amount)::DECIMAL(28, 2) AS amount_stored
FROM unnest(['payments', 'card_movements', 'transfers', 'row_changes', 'requests']) feeds (table_name)
LEFT JOIN (SELECT *, count(*) AS copies FROM delivered GROUP BY ALL) USING (table_name)
GROUP BY table_name
