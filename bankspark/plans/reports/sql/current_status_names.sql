SELECT table_name, record_id, status, title AS status_title
FROM (
    SELECT 'fees' AS table_name, fee_id AS record_id, status FROM fees
    UNION ALL SELECT 'cards', card_id, status FROM cards
)
LEFT JOIN lookups ON kind = 'status' AND code = status
