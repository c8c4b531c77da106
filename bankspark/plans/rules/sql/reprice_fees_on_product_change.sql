WITH rates AS (
    SELECT code AS card_type, arg_max(new_rate, change_id) AS rate
    FROM row_changes WHERE entity = 'card_type' AND old_rate != new_rate GROUP BY 1
)
SELECT fee_id, card_type, total_amount AS old_total,
    round(opening_amount::DECIMAL(24, 2) * (1 - rate), 2)::DECIMAL(18, 2) AS new_total
FROM fees JOIN cards USING (card_id) JOIN rates USING (card_type)
