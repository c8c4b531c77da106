SELECT loan_id, account_id, status AS old_status, CASE WHEN remaining = 0 THEN 'paid_off' ELSE status END AS new_status
FROM loans
