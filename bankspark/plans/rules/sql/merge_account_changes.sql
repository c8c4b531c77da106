WITH changes AS (
    SELECT DISTINCT *, old_closed_at IS NULL AND new_closed_at IS NOT NULL AS closes
    FROM row_changes WHERE entity = 'account'
),
values_set AS (
    SELECT account_id,
        list(CASE WHEN closes THEN 'closed' ELSE new_status END ORDER BY change_id)
            FILTER (closes OR old_status IS DISTINCT FROM new_status) AS statuses,
        list(new_amount ORDER BY change_id) FILTER (old_amount IS DISTINCT FROM new_amount) AS balances,
        list(new_closed_at ORDER BY change_id) FILTER (old_closed_at IS DISTINCT FROM new_closed_at) AS closings
    FROM changes WHERE old_amount IS NULL OR new_amount IS NOT NULL GROUP BY 1
)
SELECT account_id, list_concat([status], statuses)[-1] AS status, list_concat([balance], balances)[-1] AS balance,
    list_concat([closed_at], closings)[-1] AS closed_at,
    (SELECT count(*) FROM changes WHERE changes.account_id = accounts.account_id) AS change_count
FROM accounts LEFT JOIN values_set USING (account_id)
