WITH pairs AS (
    SELECT c.customer_id, category, count(*) AS fee_count,
        coalesce(sum(list_sum(list_transform(applied_discounts, lambda d: d.amount))), 0)
            ::DECIMAL(28, 2) AS discount_total
    FROM fees JOIN cards c USING (card_id)
    GROUP BY 1, 2
)
SELECT *,
    sum(discount_total) OVER (PARTITION BY customer_id)::DECIMAL(28, 2) AS customer_discount_total,
    sum(fee_count) OVER (PARTITION BY category)::BIGINT AS category_fee_count,
    sum(discount_total) OVER (PARTITION BY category)::DECIMAL(28, 2) AS category_discount_total
FROM pairs
