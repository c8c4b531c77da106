SELECT c.branch_code, c.customer_id, b.title AS branch_title, count(*) AS overdue_fees,
    sum(count(*)) OVER (PARTITION BY c.branch_code)::BIGINT AS branch_overdue_fees,
    bool_or(h.branch_code IS NOT DISTINCT FROM c.branch_code) AS home_branch
FROM fees f
JOIN cards c ON c.card_id = f.card_id
JOIN lookups b ON b.kind = 'branch' AND b.code = c.branch_code
LEFT JOIN customers h ON h.customer_id = c.customer_id
WHERE f.status = 'overdue'
GROUP BY 1, 2, 3
