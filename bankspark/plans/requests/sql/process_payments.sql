WITH screened AS (
    SELECT request_id, fee_id, amount, f.status,
        CASE WHEN fee_id IS NULL OR amount IS NULL OR pay_method IS NULL THEN 'missing_value'
            WHEN f.fee_id IS NULL THEN 'unknown_fee'
            WHEN employee_code IS NOT NULL AND employee_code NOT IN (SELECT code FROM lookups WHERE kind = 'employee')
                THEN 'unknown_employee'
            ELSE 'recorded' END AS outcome,
        (SELECT coalesce(max(payment_id), 0) + 1000000000000000 FROM payments)
            + row_number() OVER (ORDER BY request_id) AS new_id
    FROM (SELECT DISTINCT * FROM requests WHERE request_type = 'fee_payment') LEFT JOIN fees f USING (fee_id)
),
recorded AS (
    SELECT request_id, new_id AS payment_id, CASE status WHEN 'pending' THEN 'paid' ELSE status END AS status_after,
        lag(status_after, 1, status) OVER (PARTITION BY fee_id ORDER BY request_id) AS status_before
    FROM screened WHERE outcome = 'recorded'
)
SELECT request_id, outcome, fee_id, amount, status_before, status_after, payment_id
FROM screened LEFT JOIN recorded USING (request_id)
