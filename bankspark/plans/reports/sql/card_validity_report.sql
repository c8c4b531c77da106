SELECT card_id, card_number, full_name, expires_on, (expires_on - DATE '2025-06-30')::INT AS days_to_expiry,
    days_to_expiry BETWEEN 0 AND 30 AS expiring_soon,
    days_to_expiry < 0 AND status IS NOT DISTINCT FROM 'active' AS expired_but_active,
    year(issued_at) IS NOT DISTINCT FROM 2024 AS issued_in_period
FROM cards LEFT JOIN customers USING (customer_id)
