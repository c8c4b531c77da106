-- The code tables, and the child rows that are stored in lists, as tables of their own.

CREATE OR REPLACE TEMPORARY VIEW card_types AS
SELECT code AS card_type, title, rate, active FROM lookups WHERE kind = 'card_type';

CREATE OR REPLACE TEMPORARY VIEW discounts AS
SELECT code AS discount_code, title, rate, fixed_amount, active FROM lookups WHERE kind = 'discount';

CREATE OR REPLACE TEMPORARY VIEW interest_bands AS
SELECT code AS band_code, min_amount, max_amount, rate FROM lookups WHERE kind = 'band';

CREATE OR REPLACE TEMPORARY VIEW statuses AS
SELECT code AS status, title AS status_name FROM lookups WHERE kind = 'status';

CREATE OR REPLACE TEMPORARY VIEW branches AS
SELECT code AS branch_code, title, active FROM lookups WHERE kind = 'branch';

CREATE OR REPLACE TEMPORARY VIEW employees AS
SELECT code AS employee_code, title AS full_name, branch_code, active FROM lookups WHERE kind = 'employee';

CREATE OR REPLACE TEMPORARY VIEW account_cards AS
SELECT card_id, explode(array_distinct(array_compact(array(account_id, second_account_id)))) AS account_id FROM cards;

CREATE OR REPLACE TEMPORARY VIEW card_discount_periods AS
SELECT card_id, inline(discount_periods) FROM cards;

CREATE OR REPLACE TEMPORARY VIEW card_interest AS
SELECT card_id, inline(interest_charges) FROM cards;

CREATE OR REPLACE TEMPORARY VIEW granted_discounts AS
SELECT fee_id, card_id, inline(applied_discounts) FROM fees;

CREATE OR REPLACE TEMPORARY VIEW loan_installments AS
SELECT loan_id, inline(installments) FROM loans;

CREATE OR REPLACE TEMPORARY VIEW credit_installments AS
SELECT movement_id, card_id, inline(installments) FROM card_movements;

CREATE OR REPLACE TEMPORARY VIEW installment_payments AS
SELECT movement_id, card_id, due_on, inline(receipts) FROM credit_installments;

CREATE OR REPLACE TEMPORARY VIEW payment_alerts AS
SELECT payment_id, customer_id, explode(alerts) AS sent_at FROM payments;

CREATE OR REPLACE TEMPORARY VIEW payment_history AS
SELECT change_id, payment_id, changed_at, old_status, new_status FROM row_changes WHERE entity = 'payment';
