SELECT f.fee_id, c.card_number, c.customer_id, h.full_name, f.base_amount, f.total_amount, t.rate AS product_rate,
    (f.base_amount - f.total_amount)::DECIMAL(18, 2) AS discount_amount,
    round(a.balance::DECIMAL(28, 2) * b.rate, 2)::DECIMAL(18, 2) AS band_interest
FROM fees f
JOIN cards c ON c.card_id = f.card_id
LEFT JOIN customers h ON h.customer_id = c.customer_id
LEFT JOIN accounts a ON a.account_id = c.account_id AND a.status = 'active'
LEFT JOIN lookups t ON t.kind = 'card_type' AND t.code = c.card_type
LEFT JOIN lookups b ON b.kind = 'band' AND b.code = f.band_code
