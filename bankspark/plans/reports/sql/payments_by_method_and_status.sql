WITH p AS (SELECT DISTINCT payment_id, lower(trim(pay_method, ' ')) AS pay_method, status, amount FROM payments)
SELECT 'pair' AS breakdown, pay_method, status, count(*) AS payment_count, sum(amount)::DECIMAL(28, 2) AS paid_total
FROM p GROUP BY pay_method, status
UNION ALL
SELECT 'per_method', pay_method, '*', count(*), sum(amount)::DECIMAL(28, 2) FROM p GROUP BY pay_method
UNION ALL
SELECT 'per_status', '*', status, count(*), sum(amount)::DECIMAL(28, 2) FROM p GROUP BY status
UNION ALL
SELECT 'overall', '*', '*', count(*), coalesce(sum(amount), 0)::DECIMAL(28, 2) FROM p
