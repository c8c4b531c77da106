SELECT 'accounts' AS table_name, 'account_type' AS column_name, account_id AS row_id, 'not_listed' AS problem
FROM accounts WHERE account_type NOT IN ('savings', 'checking', 'investment')
UNION SELECT 'accounts', 'status', account_id, 'not_listed' FROM accounts
    WHERE status NOT IN ('active', 'inactive', 'blocked', 'closed')
UNION SELECT 'cards', 'status', card_id, 'not_listed' FROM cards
    WHERE status NOT IN ('active', 'inactive', 'blocked', 'closed', 'expired')
UNION SELECT 'cards', 'category', card_id, 'not_listed' FROM cards WHERE category NOT IN ('credit', 'debit')
UNION SELECT 'fees', 'status', fee_id, 'not_listed' FROM fees WHERE status NOT IN ('pending', 'paid', 'overdue')
UNION SELECT 'payments', 'status', payment_id, 'not_listed' FROM payments
    WHERE status NOT IN ('completed', 'rejected', 'pending', 'cancelled', 'overdue')
UNION SELECT 'card_movements', 'kind', movement_id, 'not_listed' FROM card_movements
    WHERE kind NOT IN ('purchase', 'withdrawal', 'refund', 'repayment')
UNION SELECT 'customers', 'full_name', customer_id, 'too_long' FROM customers WHERE length(full_name) > 100
UNION SELECT 'customers', 'email', customer_id, 'too_long' FROM customers WHERE length(email) > 100
UNION SELECT 'payments', 'reference', payment_id, 'too_long' FROM payments WHERE length(reference) > 40
UNION SELECT 'transfers', 'description', transfer_id, 'too_long' FROM transfers WHERE length(description) > 120
UNION SELECT 'accounts', 'balance', account_id, 'out_of_range' FROM accounts WHERE abs(balance) >= 100000000
UNION SELECT 'cards', 'balance', card_id, 'out_of_range' FROM cards WHERE abs(balance) >= 100000000
UNION SELECT 'payments', 'amount', payment_id, 'out_of_range' FROM payments WHERE abs(amount) >= 100000000
UNION SELECT 'card_movements', 'amount', movement_id, 'out_of_range' FROM card_movements WHERE abs(amount) >= 100000000
