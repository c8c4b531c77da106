WITH f AS (SELECT customer_id, sum(total_amount) AS v FROM fees WHERE status IN ('pending', 'overdue') GROUP BY 1),
c AS (
    SELECT customer_id, sum(entry.amount) AS v
    FROM (SELECT card_id, unnest(installments) AS entry FROM (SELECT DISTINCT * FROM card_movements))
    JOIN cards USING (card_id)
    WHERE entry.status = 'pending'
    GROUP BY 1
),
l AS (
    SELECT customer_id, sum(remaining) AS v FROM loans JOIN accounts USING (account_id) WHERE remaining > 0 GROUP BY 1
),
a AS (SELECT customer_id, sum(balance) AS v FROM accounts GROUP BY 1)
SELECT customer_id, coalesce(f.v, 0)::DECIMAL(28, 2) AS unpaid_fees, coalesce(c.v, 0)::DECIMAL(28, 2) AS card_credit,
    coalesce(l.v, 0)::DECIMAL(28, 2) AS loan_balance, coalesce(a.v, 0)::DECIMAL(28, 2) AS deposits,
    (unpaid_fees + card_credit + loan_balance - deposits)::DECIMAL(28, 2) AS exposure
FROM customers
LEFT JOIN f USING (customer_id) LEFT JOIN c USING (customer_id)
LEFT JOIN l USING (customer_id) LEFT JOIN a USING (customer_id)
