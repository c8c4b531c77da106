WITH gone_customers AS (
    SELECT customer_id AS row_id FROM customers
    WHERE customer_id IN (SELECT customer_id FROM requests WHERE request_type = 'delete_customer')
        AND customer_id NOT IN (SELECT customer_id FROM loans JOIN accounts USING (account_id) WHERE remaining > 0)
),
gone_accounts AS (SELECT account_id FROM accounts WHERE customer_id IN (FROM gone_customers)),
gone_cards AS (
    SELECT card_id FROM cards WHERE customer_id IN (FROM gone_customers) OR account_id IN (FROM gone_accounts)
),
gone_fees AS (SELECT fee_id FROM fees WHERE customer_id IN (FROM gone_customers) OR card_id IN (FROM gone_cards)),
gone_payments AS (
    SELECT payment_id FROM payments
    WHERE customer_id IN (FROM gone_customers) OR account_id IN (FROM gone_accounts) OR fee_id IN (FROM gone_fees)
)
SELECT 'customers' AS table_name, row_id FROM gone_customers
UNION SELECT 'accounts', * FROM gone_accounts
UNION SELECT 'cards', * FROM gone_cards
UNION SELECT 'fees', * FROM gone_fees
UNION SELECT 'payments', * FROM gone_payments
UNION SELECT 'fee_bills', bill_id FROM fee_bills WHERE fee_id IN (FROM gone_fees)
UNION SELECT 'loans', loan_id FROM loans WHERE account_id IN (FROM gone_accounts)
UNION SELECT 'card_movements', movement_id FROM card_movements WHERE card_id IN (FROM gone_cards)
UNION SELECT 'transfers', transfer_id FROM transfers
    WHERE source_account_id IN (FROM gone_accounts) OR target_account_id IN (FROM gone_accounts)
UNION SELECT 'row_changes', change_id FROM row_changes WHERE entity = 'payment' AND payment_id IN (FROM gone_payments)
