SELECT 'accounts' AS table_name, 'balance' AS column_name, account_id AS row_id FROM accounts WHERE balance < 0
UNION SELECT 'loans', 'principal', loan_id FROM loans WHERE principal < 0
UNION SELECT 'loans', 'term_months', loan_id FROM loans WHERE term_months <= 0
UNION SELECT 'loans', 'installments', loan_id FROM (SELECT loan_id, unnest(installments) AS entry FROM loans)
    WHERE entry.amount <= 0 OR entry.installment_no <= 0
UNION SELECT 'fees', 'applied_discounts', fee_id FROM (SELECT *, unnest(applied_discounts) AS entry FROM fees)
    WHERE entry.amount < 0 OR entry.amount > base_amount
UNION SELECT 'fee_bills', 'billed_amount', bill_id FROM fee_bills WHERE billed_amount < 0
UNION SELECT 'fee_bills', 'amount_due', bill_id FROM fee_bills WHERE amount_due < 0
UNION SELECT 'fee_bills', 'amount_paid', bill_id FROM fee_bills WHERE amount_paid < 0
UNION SELECT 'payments', 'amount', payment_id FROM payments WHERE amount <= 0
UNION SELECT 'transfers', 'amount', transfer_id FROM transfers WHERE amount <= 0
