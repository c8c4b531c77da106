SELECT 'customers' AS table_name, 'full_name' AS column_name, customer_id AS row_id
    FROM customers WHERE full_name IS NULL
UNION SELECT 'customers', 'registered_on', customer_id FROM customers WHERE registered_on IS NULL
UNION SELECT 'accounts', 'status', account_id FROM accounts WHERE status IS NULL
UNION SELECT 'accounts', 'opened_at', account_id FROM accounts WHERE opened_at IS NULL
UNION SELECT 'cards', 'status', card_id FROM cards WHERE status IS NULL
UNION SELECT 'cards', 'issued_at', card_id FROM cards WHERE issued_at IS NULL
UNION SELECT 'fees', 'band_code', fee_id FROM fees WHERE band_code IS NULL
UNION SELECT 'fees', 'created_at', fee_id FROM fees WHERE created_at IS NULL
UNION SELECT 'payments', 'paid_at', payment_id FROM payments WHERE paid_at IS NULL
