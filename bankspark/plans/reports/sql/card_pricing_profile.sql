-- The discount that each tier earns; of the tiers that fit a card, the first counts.
WITH tiers (priority, holder, lowest_level, highest_level, product, code) AS (
    VALUES (1, 'vip', 4, NULL, NULL, 'd08'), (2, 'vip', 2, NULL, NULL, 'd04'), (3, NULL, 7, 7, NULL, 'd10'),
        (4, NULL, 4, NULL, NULL, 'd08'), (5, NULL, 3, 3, NULL, 'd03'), (6, NULL, 2, 2, 'business', 'd04'),
        (7, NULL, 2, 2, 'payroll', 'd07'), (8, NULL, 2, 2, 'virtual', 'd05'), (9, NULL, 2, 2, NULL, 'd02'),
        (10, NULL, NULL, NULL, NULL, 'd01')
)
SELECT card_id, customer_id, customer_type, card_level, card_type, arg_min(code, priority) AS discount_code
FROM cards JOIN customers USING (customer_id)
JOIN tiers ON (customer_type = holder AND card_level BETWEEN lowest_level AND highest_level AND card_type = product)
    IS NOT false
GROUP BY ALL
