WITH latest AS (
    SELECT fee_id, change_id, new_status FROM row_changes WHERE entity = 'fee' AND new_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fee_id ORDER BY change_id DESC) = 1
)
SELECT card_id, c.status AS old_status, count(*) FILTER (f.status = 'overdue') AS overdue_before,
    count(*) FILTER (CASE WHEN change_id IS NULL THEN f.status ELSE new_status END = 'overdue') AS overdue_after
FROM cards c JOIN fees f USING (card_id) LEFT JOIN latest USING (fee_id)
GROUP BY 1, 2
HAVING overdue_after > 5
