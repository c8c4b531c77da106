WITH completed AS (
    SELECT fee_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments WHERE status = 'completed') GROUP BY 1
),
spans AS (
    SELECT *, greatest(amount_due, 0) AS due, greatest(paid, 0) AS available,
        sum(due) OVER (PARTITION BY fee_id ORDER BY cutoff_on, bill_id) AS span_end
    FROM fee_bills LEFT JOIN completed USING (fee_id)
)
SELECT bill_id, fee_id, cutoff_on, amount_due, amount_paid,
    (least(span_end, available) - least(span_end - due, available))::DECIMAL(18, 2) AS allocated,
    (due - allocated)::DECIMAL(18, 2) AS still_due, (amount_paid - allocated)::DECIMAL(18, 2) AS overcredited
FROM spans
