SELECT fee_id, discount_code, rate, base_amount,
    round(base_amount::DECIMAL(24, 2) * (1 - rate), 2)::DECIMAL(18, 2) AS discounted_amount,
    (total_amount - discounted_amount)::DECIMAL(18, 2) AS drift
FROM fees JOIN lookups ON kind = 'discount' AND code = discount_code
WHERE rate IS NOT NULL
