-- Single questions about accounts, loans and card credit.

CREATE OR REPLACE TEMPORARY VIEW customer_account_balances AS
SELECT customer_id, account_id, balance FROM accounts;

CREATE OR REPLACE TEMPORARY VIEW accounts_without_cards AS
SELECT account_id, account_number FROM account_activity WHERE NOT has_card;

CREATE OR REPLACE TEMPORARY VIEW recent_transfer_count AS
SELECT account_id, recent_transfers FROM account_activity;

CREATE OR REPLACE TEMPORARY VIEW loan_age AS
SELECT loan_id, principal, rate, age_days FROM accrued_loan_interest WHERE age_days IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW loan_arrears_counts AS
SELECT customer_id, arrears_count, installment_count FROM customer_risk_level;

CREATE OR REPLACE TEMPORARY VIEW open_loan_count AS
SELECT customer_id, open_loans FROM customer_risk_level;

CREATE OR REPLACE TEMPORARY VIEW pending_credit_gross AS
SELECT customer_id, pending_gross FROM pending_credit_by_customer;

CREATE OR REPLACE TEMPORARY VIEW pending_credit_net AS
SELECT customer_id, pending_net FROM pending_credit_by_customer;
