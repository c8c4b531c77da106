WITH answerable AS (
    SELECT DISTINCT a.customer_id, f.fee_id, f.status, f.due_on
    FROM (SELECT card_id, account_id FROM cards UNION SELECT card_id, second_account_id FROM cards)
    JOIN accounts a USING (account_id)
    JOIN fees f USING (card_id)
),
b AS (
    SELECT customer_id, count(*) AS n, sum(amount_due - amount_paid) AS unpaid
    FROM answerable JOIN fee_bills USING (fee_id)
    WHERE fee_bills.status IN ('pending', 'overdue') AND cutoff_on >= '2025-03-30' AND amount_due > amount_paid
    GROUP BY 1
),
f AS (SELECT customer_id, count(*) AS n FROM answerable WHERE status = 'overdue' AND due_on >= '2025-05-30' GROUP BY 1)
SELECT customer_id, full_name, email, coalesce(b.n, 0) AS open_bills,
    coalesce(unpaid, 0)::DECIMAL(28, 2) AS open_amount, coalesce(f.n, 0) AS overdue_fees
FROM customers LEFT JOIN b USING (customer_id) LEFT JOIN f USING (customer_id)
WHERE b.n > 0 OR f.n > 0
