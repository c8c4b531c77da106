WITH balances AS (
    SELECT account_id, arg_max(new_amount, change_id) AS new_balance
    FROM row_changes WHERE entity = 'account' AND old_amount != new_amount GROUP BY 1
)
SELECT fee_id, account_id, total_amount AS old_total,
    round(new_balance::DECIMAL(24, 2) * (1 + b.rate - d.rate), 2)::DECIMAL(18, 2) AS new_total
FROM fees JOIN cards USING (card_id) JOIN balances USING (account_id)
JOIN lookups b ON b.kind = 'band' AND b.code = band_code AND b.rate IS NOT NULL
JOIN lookups d ON d.kind = 'discount' AND d.code = discount_code AND d.rate IS NOT NULL
