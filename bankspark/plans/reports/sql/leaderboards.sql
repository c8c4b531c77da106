WITH p AS (SELECT DISTINCT * FROM payments),
of_customers AS (
    SELECT 'fees' AS board, 10 AS size, customer_id, sum(total_amount) AS score, NULL::TIMESTAMP AS issued_at
    FROM fees GROUP BY customer_id
    UNION ALL
    SELECT 'payments', 10, customer_id, sum(amount), NULL FROM p GROUP BY customer_id
    UNION ALL
    SELECT 'rejections', 3, customer_id, count(*), NULL FROM p WHERE status = 'rejected' GROUP BY customer_id
    UNION ALL
    SELECT 'active_cards', 5, customer_id, count(*), NULL FROM cards WHERE status = 'active' GROUP BY customer_id
    UNION ALL
    SELECT 'newest', 3, customer_id, NULL, max(issued_at) FROM cards WHERE issued_at IS NOT NULL GROUP BY customer_id
),
entries AS (
    SELECT board, size, customer_id AS entity_id, full_name, score, issued_at
    FROM of_customers JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'opening_amount', 5, card_id, NULL, opening_amount, NULL FROM cards
)
SELECT board,
    row_number() OVER (PARTITION BY board ORDER BY entries.score DESC, issued_at DESC, entity_id)::INT AS place,
    entity_id, full_name, score::DECIMAL(28, 2) AS score, issued_at
FROM entries
QUALIFY place <= size
