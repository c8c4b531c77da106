-- Single questions about fees and discounts. Filter a monthly view by month_start to ask about one month.

CREATE OR REPLACE TEMPORARY VIEW paid_fees AS
SELECT * FROM fees WHERE status = 'paid';

CREATE OR REPLACE TEMPORARY VIEW fee_status_names AS
SELECT record_id AS fee_id, status_title AS status_name FROM current_status_names WHERE table_name = 'fees';

CREATE OR REPLACE TEMPORARY VIEW past_due_pending_fees AS
SELECT fee_id, card_id, customer_id, due_on, total_amount FROM fees WHERE status = 'pending' AND due_on < as_of();

CREATE OR REPLACE TEMPORARY VIEW recent_pending_fees AS
SELECT fee_id, customer_id, full_name, due_on, total_amount
FROM past_due_pending_fees JOIN customers USING (customer_id) WHERE due_on >= add_months(as_of(), -3);

CREATE OR REPLACE TEMPORARY VIEW unpaid_past_due_fees AS
SELECT fee_id, card_id, card_number FROM fee_collection_status JOIN cards USING (card_id) WHERE untouched;

CREATE OR REPLACE TEMPORARY VIEW amount_paid_per_fee AS
SELECT fee_id, paid_total FROM fee_collection_status;

CREATE OR REPLACE TEMPORARY VIEW amount_credited_per_fee AS
SELECT fee_id, credited_total FROM fee_collection_status;

CREATE OR REPLACE TEMPORARY VIEW fees_with_product_discount AS
SELECT fee_id, customer_id, full_name, product_rate, base_amount, total_amount FROM fee_price_detail;

CREATE OR REPLACE TEMPORARY VIEW fee_interest_amount AS
SELECT fee_id, band_interest FROM fee_price_detail;

CREATE OR REPLACE TEMPORARY VIEW fee_discount_amount AS
SELECT fee_id, base_amount - total_amount AS discount_amount FROM fees;

CREATE OR REPLACE TEMPORARY VIEW fees_by_card_type_in_period AS
SELECT card_type, sum(total_amount) AS period_total
FROM fees JOIN cards USING (card_id)
WHERE created_at >= period_start() AND created_at < period_end() + 1 GROUP BY card_type;

CREATE OR REPLACE TEMPORARY VIEW max_fee_by_card_type AS
SELECT card_type, max_base, max_total FROM fee_revenue_by_card_type;

CREATE OR REPLACE TEMPORARY VIEW product_profitability AS
SELECT card_type, active_mean_fee, active_fees, active_cards FROM fee_revenue_by_card_type WHERE active_fees > 0;

CREATE OR REPLACE TEMPORARY VIEW discounts_granted_by_card_type AS
SELECT card_type, paid_count, discount_granted FROM fee_revenue_by_card_type WHERE paid_count > 0;

CREATE OR REPLACE TEMPORARY VIEW fee_count_by_card_category AS
SELECT category, sum(fee_count) AS fee_count FROM discounts_by_customer_and_category GROUP BY category;

CREATE OR REPLACE TEMPORARY VIEW discounts_by_card_category AS
SELECT category, sum(discount_total) AS discount_total FROM discounts_by_customer_and_category GROUP BY category;

-- By the card holder's home branch, whichever branches issued the cards.
CREATE OR REPLACE TEMPORARY VIEW overdue_fees_by_customer_branch AS
SELECT customer_id, branch_code, overdue_fees
FROM (
    SELECT cards.customer_id, count(*) AS overdue_fees
    FROM fees JOIN cards USING (card_id) WHERE fees.status = 'overdue' GROUP BY ALL
)
JOIN customers USING (customer_id) WHERE branch_code IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW fee_revenue_by_month AS
SELECT month_start, created_total FROM fee_totals_by_month WHERE created_count > 0;

CREATE OR REPLACE TEMPORARY VIEW fee_count_by_month AS
SELECT month(month_start) AS month, sum(created_count) AS fee_count
FROM fee_totals_by_month WHERE created_count > 0 GROUP BY ALL;

CREATE OR REPLACE TEMPORARY VIEW paid_fee_count_in_month AS
SELECT month(month_start) AS month, sum(created_paid_count) AS paid_count FROM fee_totals_by_month GROUP BY ALL;

-- The current month of every year.
CREATE OR REPLACE TEMPORARY VIEW current_month_fee_kpi AS
SELECT sum(created_total) AS fee_total FROM fee_totals_by_month WHERE month(month_start) = month(as_of());

CREATE OR REPLACE TEMPORARY VIEW fee_total_by_due_month AS
SELECT month_start, due_total FROM fee_totals_by_month WHERE due_total IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW paid_fee_total_in_month AS
SELECT month_start, due_paid_total FROM fee_totals_by_month;

CREATE OR REPLACE TEMPORARY VIEW billed_in_month AS
SELECT month_start, billed_total FROM fee_totals_by_month;

CREATE OR REPLACE TEMPORARY VIEW percentage_discounts AS
SELECT discount_code, rate FROM discounts WHERE rate IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW discount_cost_by_tier AS
SELECT code AS discount_code, fee_total, discount_cost
FROM tariff_usage_audit WHERE kind = 'discount' AND fee_count > 0;

CREATE OR REPLACE TEMPORARY VIEW invalid_interest_rates AS
SELECT code AS band_code, rate FROM tariff_usage_audit WHERE kind = 'band' AND invalid_rate;
