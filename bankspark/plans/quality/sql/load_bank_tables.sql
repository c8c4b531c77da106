WITH good_customers AS (SELECT customer_id FROM customers),
good_accounts AS (
    SELECT account_id FROM accounts
    WHERE customer_id IN (FROM good_customers)
        AND (status IS NULL OR status IN ('active', 'inactive', 'blocked', 'closed'))
),
good_cards AS (
    SELECT card_id FROM cards
    WHERE customer_id IN (FROM good_customers) AND account_id IN (FROM good_accounts)
        AND coalesce(second_account_id, account_id) IN (FROM good_accounts)
        AND (status IS NULL OR status IN ('active', 'inactive', 'blocked', 'closed', 'expired'))
),
good_fees AS (SELECT fee_id FROM fees WHERE customer_id IN (FROM good_customers) AND card_id IN (FROM good_cards)),
screened (table_name, row_id, is_good) AS (
    SELECT 'customers', customer_id, true FROM customers
    UNION ALL SELECT 'accounts', account_id, account_id IN (FROM good_accounts) FROM accounts
    UNION ALL SELECT 'cards', card_id, card_id IN (FROM good_cards) FROM cards
    UNION ALL SELECT 'fees', fee_id, fee_id IN (FROM good_fees) FROM fees
    UNION ALL SELECT 'card_movements', movement_id, card_id IN (FROM good_cards) FROM card_movements
    UNION ALL SELECT 'fee_bills', bill_id,
        fee_id IN (FROM good_fees) AND least(billed_amount, amount_due, amount_paid) >= 0
    FROM fee_bills
    UNION ALL SELECT 'loans', loan_id, account_id IN (FROM good_accounts) AND principal >= 0 AND term_months > 0
    FROM loans
    UNION ALL SELECT 'payments', payment_id,
        amount > 0 AND customer_id IN (FROM good_customers) AND account_id IN (FROM good_accounts)
        AND (fee_id IS NULL OR fee_id IN (FROM good_fees))
    FROM payments
    UNION ALL SELECT 'transfers', transfer_id,
        amount > 0 AND source_account_id IN (FROM good_accounts)
        AND (target_account_id IS NULL OR target_account_id IN (FROM good_accounts))
    FROM transfers
),
expected AS (
    SELECT unnest(['customers', 'accounts', 'cards', 'fees', 'fee_bills', 'loans', 'payments', 'card_movements',
        'transfers']) AS table_name
)
SELECT table_name, count(row_id) AS rows_read, count(row_id) - count(DISTINCT row_id) AS rows_repeated,
    count(DISTINCT row_id) FILTER (NOT is_good) AS rows_quarantined,
    count(DISTINCT row_id) FILTER (is_good) AS rows_loaded
FROM expected LEFT JOIN screened USING (table_name)
GROUP BY 1
