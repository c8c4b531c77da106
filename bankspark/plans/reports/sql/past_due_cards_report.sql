WITH p AS (
    SELECT fee_id, count(*) AS n, sum(amount) AS paid
    FROM (SELECT DISTINCT * FROM payments) WHERE year(paid_at) = 2024 GROUP BY 1
)
SELECT card_id, full_name, right(card_number, 4) AS last_four, count(*) AS fee_count,
    sum(total_amount)::DECIMAL(28, 2) AS fee_total, sum(n)::BIGINT AS payment_count,
    sum(paid)::DECIMAL(28, 2) AS paid_total
FROM cards c JOIN customers USING (customer_id) JOIN fees USING (card_id) JOIN p USING (fee_id)
WHERE c.status = 'active' AND due_on < '2025-06-30'
GROUP BY 1, 2, 3
ORDER BY fee_total DESC, paid_total DESC, card_id
