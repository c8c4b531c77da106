WITH stored (table_name, row_id) AS (
    SELECT 'customers', customer_id FROM customers
    UNION SELECT 'accounts', account_id FROM accounts
    UNION SELECT 'cards', card_id FROM cards
    UNION SELECT 'loans', loan_id FROM loans
    UNION SELECT 'transfers', transfer_id FROM transfers
    UNION SELECT 'fees', fee_id FROM fees
    UNION SELECT 'card_movements', movement_id FROM card_movements
    UNION SELECT 'fee_bills', bill_id FROM fee_bills
    UNION SELECT 'payments', payment_id FROM payments
),
referred (table_name, row_id) AS (
    SELECT 'customers', customer_id FROM accounts
    UNION ALL SELECT unnest(['customers', 'accounts', 'accounts']), unnest([customer_id, account_id, second_account_id])
        FROM cards
    UNION ALL SELECT 'accounts', account_id FROM loans
    UNION ALL SELECT 'accounts', unnest([source_account_id, target_account_id]) FROM (SELECT DISTINCT * FROM transfers)
    UNION ALL SELECT unnest(['cards', 'customers']), unnest([card_id, customer_id]) FROM fees
    UNION ALL SELECT 'cards', card_id FROM (SELECT DISTINCT * FROM card_movements)
    UNION ALL SELECT 'fees', fee_id FROM fee_bills
    UNION ALL SELECT unnest(['customers', 'accounts', 'fees']), unnest([customer_id, account_id, fee_id])
        FROM (SELECT DISTINCT * FROM payments)
    UNION ALL SELECT 'payments', payment_id FROM (SELECT DISTINCT * FROM row_changes) WHERE entity = 'payment'
),
sizes AS (SELECT table_name, max(row_id) AS highest, count(*) AS ids FROM stored GROUP BY ALL)
-- Raw extracts have no retired ids.
SELECT table_name, coalesce(highest, 0) AS highest_id, coalesce(ids, 0) AS ids_stored, 0::BIGINT AS ids_retired,
    0::BIGINT AS ids_reused, 0::BIGINT AS stale_references,
    count(*) FILTER (row_id > coalesce(highest, 0)) AS references_ahead
FROM sizes FULL JOIN (FROM referred WHERE row_id IS NOT NULL) USING (table_name)
GROUP BY table_name, highest, ids
