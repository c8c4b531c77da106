SELECT h.customer_id, b.code AS branch_code, lower(trim(p.pay_method, ' ')) AS pay_method, h.full_name,
    b.title AS branch_title, count(*) AS payment_count, sum(p.amount)::DECIMAL(28, 2) AS paid_total
FROM (SELECT DISTINCT * FROM payments) p
JOIN fees f ON f.fee_id = p.fee_id
JOIN cards c ON c.card_id = f.card_id
JOIN customers h ON h.customer_id = c.customer_id
JOIN lookups e ON e.kind = 'employee' AND e.code = p.employee_code
JOIN lookups b ON b.kind = 'branch' AND b.code = e.branch_code
WHERE year(p.paid_at) = 2024
GROUP BY 1, 2, 3, 4, 5
ORDER BY paid_total DESC, 1, 2, 3
