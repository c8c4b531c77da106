WITH uses AS (SELECT card_id, unnest(applied_discounts, recursive := true) FROM fees)
SELECT code AS discount_code, title, count(card_id) AS use_count, count(DISTINCT card_id) AS card_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS discount_total
FROM lookups LEFT JOIN uses ON uses.discount_code = code AND year(applied_at) = 2024
WHERE kind = 'discount' AND active
GROUP BY 1, 2
