WITH screened AS (
    SELECT *,
        CASE WHEN card_id IS NULL OR amount IS NULL OR due_on IS NULL THEN 'missing_value'
            WHEN card_id NOT IN (SELECT card_id FROM cards) THEN 'unknown_card' ELSE 'issued' END AS outcome,
        (SELECT coalesce(max(fee_id), 0) FROM fees) + row_number() OVER (ORDER BY request_id) AS new_id
    FROM (SELECT DISTINCT * FROM requests WHERE request_type = 'dated_fee')
),
periods AS (
    SELECT card_id, generate_subscripts(discount_periods, 1) AS entry_no, unnest(discount_periods, recursive := true)
    FROM cards
),
winners AS (
    SELECT request_id, discount_code, valid_from, rate
    FROM screened JOIN periods USING (card_id) JOIN lookups ON kind = 'discount' AND code = discount_code
    WHERE outcome = 'issued' AND rate IS NOT NULL AND valid_from <= requested_at::DATE
        AND (valid_to IS NULL OR valid_to >= requested_at::DATE)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY valid_from DESC, entry_no) = 1
)
SELECT request_id, outcome, CASE WHEN outcome = 'issued' THEN new_id END AS fee_id, discount_code, valid_from,
    CASE WHEN outcome = 'issued' THEN round(amount::DECIMAL(24, 2) * (1 - coalesce(rate, 0)), 2) END
        ::DECIMAL(18, 2) AS total_amount
FROM screened LEFT JOIN winners USING (request_id)
