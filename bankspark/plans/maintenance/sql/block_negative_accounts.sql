SELECT account_id, customer_id, balance, status AS old_status, 'blocked' AS new_status
FROM accounts
WHERE balance < 0 AND status IS DISTINCT FROM 'blocked'
