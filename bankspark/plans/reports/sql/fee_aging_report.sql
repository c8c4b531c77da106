WITH completed AS (SELECT DISTINCT * FROM payments WHERE status = 'completed'),
unpaid AS (
    SELECT card_id, due_on, DATE '2025-06-30' - due_on AS days_late,
        total_amount - (SELECT coalesce(sum(amount), 0) FROM completed p WHERE p.fee_id = f.fee_id) AS open
    FROM fees f WHERE status IN ('pending', 'overdue')
)
SELECT coalesce(branch_code, 'none') AS branch_code, coalesce(currency, 'none') AS currency,
    CASE WHEN days_late <= 0 THEN 'not_due' WHEN days_late > 90 THEN 'over_90'
        ELSE 'up_to_' || (days_late + 29) // 30 * 30 END AS age,
    count(*) AS fee_count, sum(open)::DECIMAL(28, 2) AS open_total, min(due_on) AS oldest_due_on
FROM unpaid LEFT JOIN cards USING (card_id)
WHERE open > 0
GROUP BY 1, 2, 3
