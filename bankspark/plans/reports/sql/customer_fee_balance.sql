WITH held AS (SELECT c.customer_id, f.fee_id, f.status, f.total_amount FROM fees f JOIN cards c USING (card_id)),
f AS (
    SELECT customer_id, sum(total_amount) FILTER (status = 'pending') AS waiting, sum(total_amount) AS charged
    FROM held GROUP BY 1
),
p AS (
    SELECT held.customer_id, sum(amount) AS paid
    FROM (SELECT DISTINCT * FROM payments) JOIN held USING (fee_id) GROUP BY 1
)
SELECT customer_id, waiting::DECIMAL(28, 2) AS pending_total, coalesce(charged, 0)::DECIMAL(28, 2) AS fee_total,
    coalesce(paid, 0)::DECIMAL(28, 2) AS paid_total,
    CASE WHEN fee_total = 0 THEN 'no_fees' ELSE 'ok' END AS outcome,
    CASE WHEN fee_total != 0 THEN greatest(fee_total - paid_total, 0) END::DECIMAL(28, 2) AS balance
FROM customers LEFT JOIN f USING (customer_id) LEFT JOIN p USING (customer_id)
