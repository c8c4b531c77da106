SELECT DISTINCT transfer_id, account_id, coalesce(ts::DATE, DATE '2025-06-30') AS statement_on, amount, balance,
    reference, description
FROM transfers JOIN accounts ON account_id = source_account_id
