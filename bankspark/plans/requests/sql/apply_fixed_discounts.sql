WITH asked AS (
    SELECT DISTINCT request_id, requested_at::DATE AS day, amount, f.card_id, f.base_amount
    FROM requests r LEFT JOIN fees f ON f.fee_id = r.fee_id AND f.active
    WHERE request_type = 'fixed_discount'
),
granted AS (SELECT card_id, unnest(applied_discounts).applied_at::DATE AS day FROM fees),
screened AS (
    SELECT *, least(amount, base_amount) AS discount,
        CASE WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
            WHEN card_id IS NULL THEN 'no_active_fee'
            WHEN EXISTS (FROM granted g WHERE g.card_id = a.card_id AND g.day = a.day)
                OR request_id > min(request_id) FILTER (amount > 0) OVER (PARTITION BY card_id, day)
                THEN 'already_discounted'
            WHEN amount >= base_amount THEN 'waived' ELSE 'applied' END AS outcome
    FROM asked a
)
SELECT r.request_id, r.outcome, a.card_id, a.discount AS discount_amount,
    (a.base_amount - a.discount)::DECIMAL(18, 2) AS net_amount,
    (((abs(a.discount)::DECIMAL(28, 2) * 2000000 + abs(a.base_amount)::DECIMAL(28, 2) * 100)::HUGEINT
        // nullif(abs(a.base_amount)::DECIMAL(28, 2) * 200, 0)::HUGEINT) * 0.01)::DECIMAL(5, 2) AS percent_off
FROM screened r LEFT JOIN screened a ON a.request_id = r.request_id AND a.outcome IN ('waived', 'applied')
