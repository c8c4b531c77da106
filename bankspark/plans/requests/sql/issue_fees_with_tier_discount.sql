-- The discount that each tier earns; of the tiers that fit a card, the first counts.
WITH tiers (priority, holder, lowest_level, highest_level, product, code) AS (
    VALUES (1, 'vip', 4, NULL, NULL, 'd08'), (2, 'vip', 2, NULL, NULL, 'd04'), (3, NULL, 7, 7, NULL, 'd10'),
        (4, NULL, 4, NULL, NULL, 'd08'), (5, NULL, 3, 3, NULL, 'd03'), (6, NULL, 2, 2, 'business', 'd04'),
        (7, NULL, 2, 2, 'payroll', 'd07'), (8, NULL, 2, 2, 'virtual', 'd05'), (9, NULL, 2, 2, NULL, 'd02'),
        (10, NULL, NULL, NULL, NULL, 'd01')
),
earned AS (
    SELECT card_id, arg_min(code, priority) AS code
    FROM cards JOIN customers USING (customer_id)
    JOIN tiers ON (customer_type = holder AND card_level BETWEEN lowest_level AND highest_level AND card_type = product)
        IS NOT false
    GROUP BY 1
),
priced AS (
    SELECT request_id, amount, e.code,
        CASE WHEN e.code IS NULL THEN 'unknown_card' WHEN amount IS NULL OR due_on IS NULL THEN 'missing_value'
            ELSE 'issued' END AS outcome,
        (SELECT coalesce(max(fee_id), 0) FROM fees) + row_number() OVER (ORDER BY request_id) AS new_id,
        least(coalesce(d.fixed_amount, round(amount::DECIMAL(28, 2) * d.rate, 2), 0), amount) AS discount
    FROM (SELECT DISTINCT * FROM requests WHERE request_type = 'tier_fee')
    LEFT JOIN earned e USING (card_id)
    LEFT JOIN lookups d ON d.kind = 'discount' AND d.code = e.code AND d.active
)
SELECT r.request_id, r.outcome, i.new_id AS fee_id, i.code AS discount_code,
    i.discount::DECIMAL(18, 2) AS discount_amount, (i.amount - i.discount)::DECIMAL(18, 2) AS net_amount
FROM priced r LEFT JOIN priced i ON i.request_id = r.request_id AND i.outcome = 'issued'
