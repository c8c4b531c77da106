WITH steps AS (
    SELECT payment_id, old_status, new_status,
        lag(new_status, 1, 'initial') OVER in_order AS expected,
        row_number() OVER in_order AS step_no,
        count(*) OVER (PARTITION BY payment_id) AS history_count
    FROM (SELECT DISTINCT * FROM row_changes WHERE entity = 'payment')
    WINDOW in_order AS (PARTITION BY payment_id ORDER BY change_id)
),
joined AS (SELECT * FROM (SELECT DISTINCT payment_id, status FROM payments) LEFT JOIN steps USING (payment_id))
SELECT payment_id, 'no_history' AS problem, 0::BIGINT AS history_count FROM joined WHERE step_no IS NULL
UNION
SELECT payment_id, 'broken_chain', history_count FROM joined WHERE old_status IS DISTINCT FROM expected
UNION
SELECT payment_id, 'status_mismatch', history_count
FROM joined WHERE step_no = history_count AND new_status IS DISTINCT FROM status
