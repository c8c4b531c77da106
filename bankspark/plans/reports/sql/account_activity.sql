WITH sides AS (
    SELECT transfer_id, source_account_id AS account_id FROM transfers WHERE ts >= '2025-05-30'
    UNION
    SELECT transfer_id, target_account_id FROM transfers WHERE ts >= '2025-05-30'
)
SELECT account_id, customer_id, account_number, balance, account_id IN (SELECT account_id FROM cards) AS has_card,
    (SELECT count(*) FROM sides WHERE sides.account_id = accounts.account_id) AS recent_transfers
FROM accounts
