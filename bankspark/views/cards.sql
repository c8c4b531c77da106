-- Single questions about cards.

CREATE OR REPLACE TEMPORARY VIEW active_cards AS
SELECT card_id, card_number, account_id, account_balance, customer_id FROM active_card_directory;

CREATE OR REPLACE TEMPORARY VIEW customer_active_cards AS
SELECT * FROM active_cards WHERE account_id IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW active_customer_report AS
SELECT full_name, phone, card_number, account_balance FROM active_card_directory WHERE phone IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW active_card_balances AS
SELECT card_id, card_number, title AS type_title, balance
FROM cards JOIN card_types USING (card_type) WHERE status = 'active';

CREATE OR REPLACE TEMPORARY VIEW days_to_card_expiry AS
SELECT card_id, days_to_expiry FROM card_validity_report;

CREATE OR REPLACE TEMPORARY VIEW cards_expiring_soon AS
SELECT card_id, card_number, expires_on, full_name FROM card_validity_report WHERE expiring_soon;

CREATE OR REPLACE TEMPORARY VIEW expired_but_active_cards AS
SELECT card_id, card_number, expires_on FROM card_validity_report WHERE expired_but_active;

CREATE OR REPLACE TEMPORARY VIEW cards_issued_in_period AS
SELECT * FROM cards WHERE card_id IN (SELECT card_id FROM card_validity_report WHERE issued_in_period);

CREATE OR REPLACE TEMPORARY VIEW cards_missing_pin AS
SELECT card_id, customer_id FROM cards WHERE pin_set_on IS NULL;

CREATE OR REPLACE TEMPORARY VIEW card_status_names AS
SELECT record_id AS card_id, status_title AS status_name FROM current_status_names WHERE table_name = 'cards';

CREATE OR REPLACE TEMPORARY VIEW overdue_fee_count AS
SELECT card_id, overdue_fees FROM card_fee_summary;

CREATE OR REPLACE TEMPORARY VIEW cards_with_overdue_fees AS
SELECT * FROM cards WHERE card_id IN (SELECT DISTINCT card_id FROM fees WHERE status = 'overdue');

CREATE OR REPLACE TEMPORARY VIEW cards_ranked_by_fee_count AS
SELECT card_id, fee_count FROM card_fee_summary WHERE fee_count > 0 ORDER BY fee_count DESC, card_id;

-- Unlike the ranking above, this also counts fees whose card is unknown.
CREATE OR REPLACE TEMPORARY VIEW fee_count_per_card AS
SELECT card_id, count(*) AS fee_count FROM fees GROUP BY card_id ORDER BY fee_count DESC, card_id;

CREATE OR REPLACE TEMPORARY VIEW top_cards_by_opening_amount AS
SELECT row_number() OVER (ORDER BY opening_amount DESC, card_id) AS place, *
FROM (SELECT card_id, opening_amount FROM cards ORDER BY opening_amount DESC, card_id LIMIT 5) ORDER BY place;

CREATE OR REPLACE TEMPORARY VIEW avg_interest_by_card_type AS
SELECT DISTINCT card_type, mean_charge FROM interest_by_card_type;

CREATE OR REPLACE TEMPORARY VIEW monthly_interest_by_card_type AS
SELECT card_type, month(month_start) AS month, interest_total
FROM interest_by_card_type WHERE year(month_start) = year(as_of()) ORDER BY card_type, month;

CREATE OR REPLACE TEMPORARY VIEW card_payment_total AS
SELECT card_id, paid_total FROM card_fee_summary;

CREATE OR REPLACE TEMPORARY VIEW card_fee_payments_in_period AS
SELECT card_id, paid_in_period FROM card_fee_summary;
