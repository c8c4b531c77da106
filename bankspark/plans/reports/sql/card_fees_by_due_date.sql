SELECT card_id, due_on, count(*) AS fee_count, sum(total_amount)::DECIMAL(28, 2) AS fee_total
FROM fees JOIN cards USING (card_id)
GROUP BY ALL
