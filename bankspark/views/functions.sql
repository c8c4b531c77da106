-- One figure for one id; an unknown id gives null. Called on a column, each is planned as a join.

CREATE OR REPLACE TEMPORARY FUNCTION paid_total_of(customer BIGINT)
RETURN (SELECT max(completed_total) FROM customer_paid_total WHERE customer_id = customer);

CREATE OR REPLACE TEMPORARY FUNCTION risk_level_of(customer BIGINT)
RETURN (SELECT max(risk_level) FROM customer_risk_level WHERE customer_id = customer);

CREATE OR REPLACE TEMPORARY FUNCTION pending_fees_of(customer BIGINT)
RETURN (SELECT max(pending_total) FROM customer_pending_fees WHERE customer_id = customer);

CREATE OR REPLACE TEMPORARY FUNCTION fee_balance_of(customer BIGINT)
RETURN (SELECT max(balance) FROM customer_fee_balance WHERE customer_id = customer);

CREATE OR REPLACE TEMPORARY FUNCTION pending_credit_of(customer BIGINT)
RETURN (SELECT max(pending_net) FROM pending_credit_net WHERE customer_id = customer);

CREATE OR REPLACE TEMPORARY FUNCTION card_payments_of(card BIGINT)
RETURN (SELECT max(paid_total) FROM card_fee_summary WHERE card_id = card);

CREATE OR REPLACE TEMPORARY FUNCTION overdue_fees_of(card BIGINT)
RETURN (SELECT max(overdue_fees) FROM overdue_fee_count WHERE card_id = card);

CREATE OR REPLACE TEMPORARY FUNCTION days_to_expiry_of(card BIGINT)
RETURN (SELECT max(days_to_expiry) FROM days_to_card_expiry WHERE card_id = card);

CREATE OR REPLACE TEMPORARY FUNCTION card_status_of(card BIGINT)
RETURN (SELECT max(status_name) FROM card_status_names WHERE card_id = card);

CREATE OR REPLACE TEMPORARY FUNCTION fee_status_of(fee BIGINT)
RETURN (SELECT max(status_name) FROM fee_status_names WHERE fee_id = fee);

CREATE OR REPLACE TEMPORARY FUNCTION discount_of(fee BIGINT)
RETURN (SELECT max(discount_amount) FROM fee_discount_amount WHERE fee_id = fee);

CREATE OR REPLACE TEMPORARY FUNCTION band_interest_of(fee BIGINT)
RETURN (SELECT max(band_interest) FROM fee_interest_amount WHERE fee_id = fee);

CREATE OR REPLACE TEMPORARY FUNCTION accrued_interest_of(loan BIGINT)
RETURN (SELECT max(interest) FROM accrued_loan_interest WHERE loan_id = loan);

-- Null for a card without bills.
CREATE OR REPLACE TEMPORARY FUNCTION billing_summary_of(card BIGINT)
RETURN (
    SELECT max(concat(billed_installments, ' installments billed, totaling ', billed_total))
    FROM card_fee_summary WHERE card_id = card
);

-- Figures that take more than an id. Periods include both of their days.

-- The fee on an opening amount; null for an unknown card type, or an amount in no interest band.
CREATE OR REPLACE TEMPORARY FUNCTION fee_quote_for(product STRING, opening DECIMAL(18, 2))
RETURNS DECIMAL(18, 2)
RETURN round(opening * (
    1 - (SELECT max(rate) FROM card_types WHERE card_type = product)
    + (SELECT min_by(rate, band_code) FROM interest_bands WHERE opening BETWEEN min_amount AND max_amount)
), 2);

-- Completed payments of a card's fees. A null day leaves the period open on that side.
CREATE OR REPLACE TEMPORARY FUNCTION card_payments_between(card BIGINT, first_day DATE, last_day DATE)
RETURN (
    SELECT coalesce(sum(amount), 0) FROM payments JOIN fees USING (fee_id)
    WHERE card_id = card AND payments.status = 'completed'
        AND (first_day IS NULL OR paid_at >= first_day) AND (last_day IS NULL OR paid_at < last_day + 1)
);

-- Simple interest from disbursement to a day, 0 before it. Halves of a cent go away from zero.
CREATE OR REPLACE TEMPORARY FUNCTION loan_interest_on(loan BIGINT, on_day DATE)
RETURNS DECIMAL(18, 2)
RETURN (
    SELECT max((yearly_cents * days + if(yearly_cents < 0, -182.5, 182.5)) DIV 365)
    FROM (
        SELECT CAST(principal * rate * 100 AS DECIMAL(26, 6)) AS yearly_cents,
            greatest(datediff(on_day, date(disbursed_at)), 0) AS days
        FROM loans WHERE loan_id = loan
    )
) * 0.01;

-- Receipts on the credit installments of one card product.
CREATE OR REPLACE TEMPORARY FUNCTION installment_receipts_between(product STRING, first_day DATE, last_day DATE)
RETURN (
    SELECT coalesce(sum(amount), 0) FROM installment_payments JOIN cards USING (card_id)
    WHERE card_type = product AND paid_on BETWEEN first_day AND last_day
);
