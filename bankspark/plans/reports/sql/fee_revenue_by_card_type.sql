SELECT card_type, sum(total_amount)::DECIMAL(28, 2) AS fee_total,
    coalesce(sum(total_amount) FILTER (created_at::DATE BETWEEN '2023-06-22' AND '2025-12-31'), 0)
        ::DECIMAL(28, 2) AS period_total,
    max(base_amount) AS max_base, max(total_amount) AS max_total,
    count(*) FILTER (c.status = 'active') AS active_fees,
    count(DISTINCT card_id) FILTER (c.status = 'active') AS active_cards,
    avg(total_amount) FILTER (c.status = 'active')::DOUBLE AS active_mean_fee,
    count(*) FILTER (f.status = 'paid' AND year(due_on) = 2025) AS paid_count,
    coalesce(sum(base_amount - total_amount) FILTER (f.status = 'paid' AND year(due_on) = 2025), 0)
        ::DECIMAL(28, 2) AS discount_granted
FROM fees f JOIN cards c USING (card_id)
WHERE card_type IN (SELECT code FROM lookups WHERE kind = 'card_type')
GROUP BY 1
