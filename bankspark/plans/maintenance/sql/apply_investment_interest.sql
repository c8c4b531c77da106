WITH credited AS (
    SELECT account_id, balance AS old_balance, round(balance::DECIMAL(24, 2) * 1.01, 2)::DECIMAL(18, 2) AS new_balance
    FROM accounts WHERE account_type = 'investment' AND status = 'active'
),
repriced AS (
    SELECT account_id, round(new_balance::DECIMAL(24, 2) * (1 + b.rate - d.rate), 2) AS new_total
    FROM credited JOIN cards USING (account_id) JOIN fees USING (card_id)
    JOIN lookups b ON b.kind = 'band' AND b.code = band_code
    JOIN lookups d ON d.kind = 'discount' AND d.code = discount_code
    WHERE old_balance != new_balance
)
SELECT account_id, old_balance, new_balance, count(new_total) AS fees_repriced,
    coalesce(sum(new_total), 0)::DECIMAL(28, 2) AS repriced_total
FROM credited LEFT JOIN repriced USING (account_id)
GROUP BY ALL
