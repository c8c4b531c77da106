WITH texts (table_name, column_name, row_id, text) AS (
    SELECT 'customers', 'full_name', customer_id, full_name FROM customers
    UNION SELECT 'customers', 'document_no', customer_id, document_no FROM customers
    UNION SELECT 'customers', 'email', customer_id, email FROM customers
    UNION SELECT 'accounts', 'account_number', account_id, account_number FROM accounts
    UNION SELECT 'cards', 'card_number', card_id, card_number FROM cards
    UNION SELECT 'payments', 'reference', payment_id, reference FROM payments
    UNION SELECT 'transfers', 'reference', transfer_id, reference FROM transfers
),
collisions AS (
    SELECT table_name, column_name, row_id, min(row_id) OVER same_key AS first_id
    FROM texts
    WHERE text IS NOT NULL
    WINDOW same_key AS (PARTITION BY table_name, column_name, strip_accents(lower(rtrim(text, ' '))))
    QUALIFY count(*) OVER same_key > 1
)
SELECT * FROM collisions
UNION ALL
SELECT 'cards', 'second_account_id', card_id, card_id FROM cards WHERE second_account_id = account_id
UNION ALL
SELECT 'loans', 'installments', loan_id, loan_id
FROM (SELECT loan_id, unnest(installments).installment_no AS number FROM loans)
GROUP BY loan_id HAVING count(DISTINCT number) < count(*)
