WITH asked AS (
    SELECT account_id, min(request_id) AS first_request_id
    FROM requests WHERE request_type = 'delete_account' AND account_id IS NOT NULL GROUP BY 1
),
sides AS (
    SELECT transfer_id, source_account_id AS account_id FROM transfers
    UNION SELECT transfer_id, target_account_id FROM transfers
)
SELECT account_id, first_request_id, count(transfer_id) AS transfer_count,
    CASE WHEN account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_account'
        WHEN transfer_count > 0 THEN 'restricted' ELSE 'deletable' END AS outcome
FROM asked LEFT JOIN sides USING (account_id)
GROUP BY 1, 2
