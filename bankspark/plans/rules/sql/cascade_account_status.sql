WITH winners AS (
    SELECT account_id, arg_max(new_status, change_id) AS new_status, max(change_id) AS change_id
    FROM row_changes WHERE entity = 'account' AND new_status IN ('blocked', 'closed', 'inactive') GROUP BY 1
)
SELECT card_id, account_id, status AS old_status, new_status, change_id FROM cards JOIN winners USING (account_id)
