WITH bases AS (
    SELECT fee_id, arg_max(new_amount, change_id) AS base
    FROM row_changes WHERE entity = 'fee' AND old_amount != new_amount GROUP BY 1
)
SELECT bill_id, fee_id, billed_amount AS old_billed,
    round(base::DECIMAL(24, 2) * 0.01, 2)::DECIMAL(18, 2) AS new_billed, amount_due
FROM fee_bills JOIN bases USING (fee_id)
