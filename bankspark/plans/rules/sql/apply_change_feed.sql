WITH changes AS (SELECT DISTINCT * FROM row_changes WHERE entity != 'payment'),
card_statuses AS (
    SELECT card_id, change_id, new_status FROM changes WHERE entity = 'card' AND new_status IS NOT NULL
    UNION ALL
    SELECT c.card_id, change_id, new_status FROM changes JOIN cards c USING (account_id)
    WHERE entity = 'account' AND new_status IN ('blocked', 'closed', 'inactive')
),
reached AS (
    SELECT f.*, c.opening_amount, x.change_id, x.entity, x.new_amount, x.new_rate
    FROM fees f JOIN cards c USING (card_id) JOIN changes x
        ON x.entity = 'account' AND x.account_id = c.account_id AND x.old_amount != x.new_amount
        OR x.entity = 'card_type' AND x.code = c.card_type AND x.old_rate != x.new_rate
        OR x.entity = 'discount' AND list_contains([period.discount_code FOR period IN c.discount_periods], x.code)
),
totals AS (
    SELECT r.fee_id, r.change_id, CASE r.entity
        WHEN 'account' THEN r.new_amount::DECIMAL(24, 2) * (1 + b.rate - d.rate)
        WHEN 'card_type' THEN opening_amount::DECIMAL(24, 2) * (1 - r.new_rate)
        ELSE coalesce(rebased.new_amount, base_amount)::DECIMAL(24, 2) * (1 - r.new_rate) END AS total
    FROM reached r
    ASOF LEFT JOIN (FROM changes WHERE entity = 'fee' AND new_amount IS NOT NULL) rebased
        ON rebased.fee_id = r.fee_id AND r.change_id > rebased.change_id
    LEFT JOIN lookups b ON b.kind = 'band' AND b.code = band_code
    LEFT JOIN lookups d ON d.kind = 'discount' AND d.code = discount_code
)
SELECT 'cards' AS table_name, card_id AS row_id, coalesce(last_status, status) AS status,
    NULL::DECIMAL(18, 2) AS base_amount, NULL::DECIMAL(18, 2) AS total_amount
FROM cards
LEFT JOIN (SELECT card_id, arg_max(new_status, change_id) AS last_status FROM card_statuses GROUP BY 1) USING (card_id)
UNION ALL
SELECT 'fees', fee_id, coalesce(last_status, status), coalesce(last_base, base_amount),
    coalesce(round(last_total, 2)::DECIMAL(18, 2), total_amount)
FROM fees
LEFT JOIN (
    SELECT fee_id, arg_max(new_status, change_id) AS last_status, arg_max(new_amount, change_id) AS last_base
    FROM changes WHERE entity = 'fee' GROUP BY 1
) USING (fee_id)
LEFT JOIN (SELECT fee_id, arg_max(total, change_id) AS last_total FROM totals GROUP BY 1) USING (fee_id)
