WITH a AS (SELECT customer_id, sum(balance) AS held FROM accounts GROUP BY 1),
f AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS charged FROM fees GROUP BY 1),
p AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (status = 'pending') AS waiting,
        sum(amount) FILTER (status = 'pending') AS waiting_total
    FROM (SELECT DISTINCT * FROM payments) GROUP BY 1
)
SELECT customer_id, full_name, coalesce(held, 0)::DECIMAL(28, 2) AS balance,
    coalesce(waiting, 0) AS pending_count, coalesce(waiting_total, 0)::DECIMAL(28, 2) AS pending_total,
    coalesce(f.n, 0) AS fee_count, coalesce(charged, 0)::DECIMAL(28, 2) AS fee_total,
    charged::DOUBLE / f.n AS mean_fee,
    (sign(charged) * (((abs(charged) * 200)::HUGEINT + p.n) // (2 * p.n)) * 0.01)::DECIMAL(28, 2) AS fee_per_payment
FROM customers LEFT JOIN a USING (customer_id) LEFT JOIN f USING (customer_id) LEFT JOIN p USING (customer_id)
