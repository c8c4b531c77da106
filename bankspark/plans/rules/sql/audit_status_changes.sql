SELECT DISTINCT change_id, entity || 's' AS table_name,
    CASE entity WHEN 'card' THEN card_id ELSE fee_id END AS record_id,
    changed_at, o.title AS old_title, n.title AS new_title,
    to_json({'old_status': o.title, 'new_status': n.title})::VARCHAR AS details
FROM row_changes
LEFT JOIN lookups o ON o.kind = 'status' AND o.code = old_status
LEFT JOIN lookups n ON n.kind = 'status' AND n.code = new_status
WHERE entity IN ('card', 'fee')
