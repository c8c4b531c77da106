SELECT DISTINCT change_id, payment_id, changed_at, old_status, new_status
FROM row_changes
WHERE entity = 'payment' AND (old_status IS DISTINCT FROM 'initial' OR changed_at >= '2024-06-30')
