-- Single questions about customers. Filter a view by customer_id to ask about one of them.

CREATE OR REPLACE TEMPORARY VIEW customer_count AS
SELECT count(*) AS customer_total FROM customers;

CREATE OR REPLACE TEMPORARY VIEW most_common_customer_type AS
SELECT customer_type FROM customer_base_by_type WHERE most_common;

CREATE OR REPLACE TEMPORARY VIEW inactive_customer_count AS
SELECT coalesce(sum(inactive_count), 0) AS inactive_count FROM customer_base_by_type;

CREATE OR REPLACE TEMPORARY VIEW customers_without_payments AS
SELECT customer_id, full_name, phone, email FROM customer_payment_activity WHERE never_paid;

CREATE OR REPLACE TEMPORARY VIEW payments_per_customer AS
SELECT customer_id, full_name, paid_total FROM customer_payment_activity WHERE NOT never_paid;

CREATE OR REPLACE TEMPORARY VIEW customer_paid_total AS
SELECT customer_id, completed_total FROM customer_payment_activity;

CREATE OR REPLACE TEMPORARY VIEW payment_share AS
SELECT customer_id, completed_share FROM customer_payment_activity;

CREATE OR REPLACE TEMPORARY VIEW alerts_per_customer AS
SELECT customer_id, full_name, alert_count FROM customer_payment_activity WHERE alert_count > 0;

CREATE OR REPLACE TEMPORARY VIEW avg_fee_per_customer AS
SELECT customer_id, full_name, mean_fee FROM customer_financial_summary WHERE fee_count > 0;

CREATE OR REPLACE TEMPORARY VIEW customer_roi AS
SELECT customer_id, full_name, fee_total, payment_count, fee_per_payment
FROM customer_financial_summary
JOIN (SELECT customer_id, count(*) AS payment_count FROM payments GROUP BY customer_id) USING (customer_id)
WHERE fee_count > 0;

CREATE OR REPLACE TEMPORARY VIEW customer_pending_fees AS
SELECT customer_id, pending_total FROM customer_fee_balance;

CREATE OR REPLACE TEMPORARY VIEW cards_per_customer AS
SELECT customer_id, full_name, card_count FROM customer_card_holdings WHERE card_count > 0;

CREATE OR REPLACE TEMPORARY VIEW multi_card_customers AS
SELECT * FROM cards_per_customer WHERE card_count > 1;

CREATE OR REPLACE TEMPORARY VIEW customers_without_cards AS
SELECT customer_id, full_name FROM customer_card_holdings WHERE card_count = 0;

CREATE OR REPLACE TEMPORARY VIEW customers_with_credit_and_debit AS
SELECT customer_id, full_name FROM customer_card_holdings WHERE credit_and_debit;

CREATE OR REPLACE TEMPORARY VIEW customers_with_blocked_cards AS
SELECT customer_id, full_name FROM customer_card_holdings WHERE blocked_cards > 0;

-- Once per account that is no card's primary account, and once for a customer without any account.
CREATE OR REPLACE TEMPORARY VIEW customers_with_cardless_accounts AS
SELECT customer_id, full_name, account_id
FROM customers LEFT JOIN accounts USING (customer_id)
ANTI JOIN (SELECT DISTINCT account_id FROM cards) USING (account_id);

CREATE OR REPLACE TEMPORARY VIEW customers_recently_overdue AS
SELECT customer_id, full_name FROM customers_with_recent_debt WHERE overdue_fees > 0;

CREATE OR REPLACE TEMPORARY VIEW discounts_per_customer AS
SELECT customer_id, full_name, discount_total
FROM (
    SELECT customer_id, sum(amount) AS discount_total FROM granted_discounts JOIN cards USING (card_id) GROUP BY ALL
)
JOIN customers USING (customer_id);

-- Each board reads only its own table. The leaderboards report has them all, at any length.
CREATE OR REPLACE TEMPORARY VIEW top_customers_by_fees AS
SELECT row_number() OVER (ORDER BY fee_total DESC, customer_id) AS place, *
FROM (
    SELECT customer_id, full_name, fee_total
    FROM (SELECT customer_id, sum(total_amount) AS fee_total FROM fees GROUP BY ALL)
    JOIN customers USING (customer_id) ORDER BY fee_total DESC, customer_id LIMIT 10
) ORDER BY place;

CREATE OR REPLACE TEMPORARY VIEW top_customers_by_payments AS
SELECT row_number() OVER (ORDER BY paid_total DESC, customer_id) AS place, *
FROM (
    SELECT customer_id, full_name, paid_total
    FROM (SELECT customer_id, sum(amount) AS paid_total FROM payments GROUP BY ALL)
    JOIN customers USING (customer_id) ORDER BY paid_total DESC, customer_id LIMIT 10
) ORDER BY place;

CREATE OR REPLACE TEMPORARY VIEW top_customers_by_rejections AS
SELECT row_number() OVER (ORDER BY rejections DESC, customer_id) AS place, *
FROM (
    SELECT customer_id, full_name, rejections
    FROM (SELECT customer_id, count(*) AS rejections FROM payments WHERE status = 'rejected' GROUP BY ALL)
    JOIN customers USING (customer_id) ORDER BY rejections DESC, customer_id LIMIT 3
) ORDER BY place;

CREATE OR REPLACE TEMPORARY VIEW top_customers_by_active_cards AS
SELECT row_number() OVER (ORDER BY card_count DESC, customer_id) AS place, *
FROM (
    SELECT customer_id, full_name, card_count
    FROM (SELECT customer_id, count(*) AS card_count FROM cards WHERE status = 'active' GROUP BY ALL)
    JOIN customers USING (customer_id) ORDER BY card_count DESC, customer_id LIMIT 5
) ORDER BY place;

CREATE OR REPLACE TEMPORARY VIEW newest_customers AS
SELECT row_number() OVER (ORDER BY issued_at DESC, customer_id) AS place, *
FROM (
    SELECT customer_id, full_name, issued_at
    FROM (SELECT customer_id, max(issued_at) AS issued_at FROM cards WHERE issued_at IS NOT NULL GROUP BY ALL)
    JOIN customers USING (customer_id) ORDER BY issued_at DESC, customer_id LIMIT 3
) ORDER BY place;
