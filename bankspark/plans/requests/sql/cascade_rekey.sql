WITH firsts AS (
    SELECT customer_id, new_customer_id FROM requests WHERE request_type = 'rekey'
    QUALIFY request_id = min(request_id) OVER (PARTITION BY customer_id)
        AND request_id = min(request_id) OVER (PARTITION BY new_customer_id)
),
holders AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, customer_id FROM customers
    UNION SELECT 'accounts', account_id, customer_id FROM accounts
    UNION SELECT 'cards', card_id, customer_id FROM cards
    UNION SELECT 'fees', fee_id, customer_id FROM fees
    UNION SELECT 'payments', payment_id, customer_id FROM payments
)
SELECT DISTINCT table_name, row_id, customer_id AS old_customer_id, new_customer_id
FROM holders JOIN firsts USING (customer_id)
WHERE customer_id IN (SELECT customer_id FROM customers) AND new_customer_id NOT IN (SELECT customer_id FROM customers)
