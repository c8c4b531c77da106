WITH named (table_name, column_name, row_id, parent, value) AS (
    SELECT 'accounts', 'customer_id', account_id, 'customers', customer_id::VARCHAR FROM accounts
    UNION SELECT 'cards', 'customer_id', card_id, 'customers', customer_id::VARCHAR FROM cards
    UNION SELECT 'cards', 'account_id', card_id, 'accounts', account_id::VARCHAR FROM cards
    UNION SELECT 'cards', 'second_account_id', card_id, 'accounts', second_account_id::VARCHAR FROM cards
    UNION SELECT 'cards', 'card_type', card_id, 'card_type', card_type FROM cards
    UNION SELECT 'cards', 'branch_code', card_id, 'branch', branch_code FROM cards
    UNION SELECT 'fees', 'card_id', fee_id, 'cards', card_id::VARCHAR FROM fees
    UNION SELECT 'fees', 'customer_id', fee_id, 'customers', customer_id::VARCHAR FROM fees
    UNION SELECT 'fees', 'discount_code', fee_id, 'discount', discount_code FROM fees
    UNION SELECT 'fees', 'band_code', fee_id, 'band', band_code FROM fees
    UNION SELECT 'fee_bills', 'fee_id', bill_id, 'fees', fee_id::VARCHAR FROM fee_bills
    UNION SELECT 'loans', 'account_id', loan_id, 'accounts', account_id::VARCHAR FROM loans
    UNION SELECT 'payments', 'customer_id', payment_id, 'customers', customer_id::VARCHAR FROM payments
    UNION SELECT 'payments', 'account_id', payment_id, 'accounts', account_id::VARCHAR FROM payments
    UNION SELECT 'payments', 'fee_id', payment_id, 'fees', fee_id::VARCHAR FROM payments
    UNION SELECT 'payments', 'employee_code', payment_id, 'employee', employee_code FROM payments
    UNION SELECT 'card_movements', 'card_id', movement_id, 'cards', card_id::VARCHAR FROM card_movements
    UNION SELECT 'transfers', 'source_account_id', transfer_id, 'accounts', source_account_id::VARCHAR FROM transfers
    UNION SELECT 'transfers', 'target_account_id', transfer_id, 'accounts', target_account_id::VARCHAR FROM transfers
),
present (parent, value) AS (
    SELECT kind, code FROM lookups
    UNION ALL SELECT 'customers', customer_id::VARCHAR FROM customers
    UNION ALL SELECT 'accounts', account_id::VARCHAR FROM accounts
    UNION ALL SELECT 'cards', card_id::VARCHAR FROM cards
    UNION ALL SELECT 'fees', fee_id::VARCHAR FROM fees
)
SELECT table_name, column_name, row_id, value AS missing_value
FROM named ANTI JOIN present USING (parent, value)
WHERE value IS NOT NULL
