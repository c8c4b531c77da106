WITH credits AS (
    SELECT fee_id, sum(amount)::DECIMAL(28, 2) AS credited
    FROM (SELECT DISTINCT * FROM requests WHERE request_type = 'fee_payment' AND amount > 0) GROUP BY 1
)
SELECT bill_id, fee_id, credited, (amount_paid + credited)::DECIMAL(28, 2) AS amount_paid, status AS old_status,
    'paid' AS new_status
FROM fee_bills JOIN credits USING (fee_id)
