WITH winners AS (
    SELECT card_id, code, new_rate
    FROM (SELECT card_id, unnest(discount_periods).discount_code AS code FROM cards)
    JOIN (SELECT change_id, code, new_rate FROM row_changes WHERE entity = 'discount' AND new_rate IS NOT NULL)
        USING (code)
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY change_id DESC) = 1
)
SELECT fee_id, card_id, code AS discount_code, total_amount AS old_total,
    round(base_amount::DECIMAL(24, 2) * (1 - new_rate), 2)::DECIMAL(18, 2) AS new_total
FROM fees JOIN winners USING (card_id)
