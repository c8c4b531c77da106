-- Single questions about payments.

CREATE OR REPLACE TEMPORARY VIEW payments_by_status AS
SELECT status, payment_count, paid_total FROM payments_by_method_and_status WHERE breakdown = 'per_status';

CREATE OR REPLACE TEMPORARY VIEW pending_payment_total AS
SELECT coalesce(sum(paid_total), 0) AS pending_total FROM payments_by_status WHERE status = 'pending';

CREATE OR REPLACE TEMPORARY VIEW payment_count_by_method AS
SELECT pay_method, payment_count FROM payments_by_method_and_status WHERE breakdown = 'per_method';

CREATE OR REPLACE TEMPORARY VIEW completed_payments_by_method AS
SELECT pay_method, paid_total FROM payments_by_method_and_status WHERE breakdown = 'pair' AND status = 'completed';

CREATE OR REPLACE TEMPORARY VIEW completed_payments_by_month AS
SELECT trunc(date(paid_at), 'month') AS month_start, sum(amount) AS completed_total
FROM payments WHERE status = 'completed' AND paid_at IS NOT NULL GROUP BY ALL ORDER BY month_start;

-- Payments dated today or later, by the number of their month in whichever year.
CREATE OR REPLACE TEMPORARY VIEW projected_vs_realized_income AS
SELECT month(paid_at) AS month, sum(if(status = 'pending', amount, 0)) AS projected,
    sum(if(status = 'completed', amount, 0)) AS realized
FROM payments WHERE paid_at >= as_of() GROUP BY ALL;

CREATE OR REPLACE TEMPORARY VIEW avg_payment_by_card_type AS
SELECT card_type, type_title, mean_payment FROM completed_payments_by_card_type;

CREATE OR REPLACE TEMPORARY VIEW payments_by_currency AS
SELECT DISTINCT currency, currency_total FROM payments_by_branch_and_currency;

CREATE OR REPLACE TEMPORARY VIEW payments_by_branch AS
SELECT DISTINCT branch_code, branch_title, branch_total
FROM payments_by_branch_and_currency WHERE branch_title IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW weekend_payments AS
SELECT * EXCEPT (list_name) FROM payment_review_lists WHERE list_name = 'weekend';

CREATE OR REPLACE TEMPORARY VIEW recent_pending_payments AS
SELECT * EXCEPT (list_name, day_name) FROM payment_review_lists WHERE list_name = 'recent_pending';

CREATE OR REPLACE TEMPORARY VIEW payments_by_customer_and_method AS
SELECT customer_id, bucket AS pay_method, paid_total FROM customer_payment_breakdowns WHERE breakdown = 'pay_method';

CREATE OR REPLACE TEMPORARY VIEW customer_payments_by_quarter AS
SELECT customer_id, bucket AS quarter, paid_total FROM customer_payment_breakdowns WHERE breakdown = 'quarter';

CREATE OR REPLACE TEMPORARY VIEW recent_payments_by_fee_status AS
SELECT customer_id, bucket AS fee_status, paid_total FROM customer_payment_breakdowns WHERE breakdown = 'fee_status';

CREATE OR REPLACE TEMPORARY VIEW prior_year_payments_by_card_type AS
SELECT customer_id, bucket AS card_type, paid_total FROM customer_payment_breakdowns WHERE breakdown = 'card_type';

CREATE OR REPLACE TEMPORARY VIEW customer_payment_history AS
SELECT customer_id, payment_id, paid_at, amount, pay_method, changed_at, old_status, new_status
FROM payment_status_timeline;

CREATE OR REPLACE TEMPORARY VIEW account_payment_history AS
SELECT account_id, payment_id, paid_at, amount, changed_at, new_status FROM payment_status_timeline;
