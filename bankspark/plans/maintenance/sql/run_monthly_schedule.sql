WITH RECURSIVE months (run_on) AS (VALUES (DATE '2025-07-01'), (DATE '2025-08-01')),
card_months (run_on, last_paid_at, renewed, expires_on, at_start, after_expiry, at_end) AS (
    SELECT DATE '2025-06-01', last_paid_at, false, expires_on, status, status, status
    FROM cards
    LEFT JOIN (SELECT card_id, max(paid_at) AS last_paid_at FROM payments JOIN fees USING (fee_id) GROUP BY 1)
        USING (card_id)
    UNION ALL
    SELECT (run_on + INTERVAL 1 MONTH)::DATE AS today, last_paid_at, expires_on <= today + INTERVAL 3 MONTHS AS is_due,
        CASE WHEN is_due THEN (expires_on + INTERVAL 3 YEARS)::DATE ELSE expires_on END AS valid_until, at_end,
        CASE WHEN valid_until <= today THEN 'expired' ELSE at_end END AS checked,
        CASE WHEN checked IS NULL OR checked NOT IN ('active', 'inactive') THEN checked
            WHEN last_paid_at > today - INTERVAL 6 MONTHS THEN 'active' ELSE 'inactive' END
    FROM card_months WHERE run_on < '2025-08-01'
),
changes (run_on, job) AS (
    SELECT run_on, 'bill' FROM months JOIN fees f ON f.active
    WHERE NOT EXISTS (FROM fee_bills b WHERE b.fee_id = f.fee_id AND date_trunc('month', cutoff_on) = run_on)
    UNION ALL SELECT run_on, 'renew' FROM card_months WHERE renewed
    UNION ALL SELECT run_on, 'expire' FROM card_months WHERE at_start IS DISTINCT FROM after_expiry
    UNION ALL SELECT run_on, 'deactivate' FROM card_months WHERE after_expiry = 'active' AND at_end = 'inactive'
    UNION ALL SELECT run_on, 'reactivate' FROM card_months WHERE after_expiry = 'inactive' AND at_end = 'active'
    UNION ALL SELECT run_on, 'snapshot' FROM months JOIN fees ON status = 'pending' GROUP BY run_on, customer_id
),
runs AS (SELECT run_on, unnest(['bill', 'renew', 'expire', 'deactivate', 'reactivate', 'snapshot']) AS job FROM months)
SELECT run_on, job, count(changes.job) AS rows_changed FROM runs LEFT JOIN changes USING (run_on, job) GROUP BY 1, 2
