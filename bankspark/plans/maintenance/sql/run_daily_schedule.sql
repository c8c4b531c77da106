WITH RECURSIVE days (run_on) AS (VALUES (DATE '2025-06-30'), (DATE '2025-07-01'), (DATE '2025-07-02')),
card_days (run_on, overdue, expires_on, balance, at_start, after_block, after_expiry, at_end) AS (
    SELECT DATE '2025-06-29', (SELECT count(*) FROM fees f WHERE f.card_id = c.card_id AND f.status = 'overdue'),
        expires_on, balance, status, status, status, status
    FROM cards c
    UNION ALL
    SELECT run_on + 1, overdue, expires_on, balance, at_end,
        CASE WHEN overdue > 3 THEN 'blocked' ELSE at_end END AS first_step,
        CASE WHEN expires_on <= run_on AND first_step IS NOT NULL THEN 'expired' ELSE first_step END AS second_step,
        CASE WHEN second_step = 'active' AND balance < 0 THEN 'blocked' ELSE second_step END
    FROM card_days WHERE run_on < '2025-07-02'
),
changes (run_on, job) AS (
    SELECT DATE '2025-06-30', 'close_loans' FROM loans WHERE remaining = 0 AND status != 'paid_off'
    UNION ALL
    SELECT DATE '2025-06-30', 'block_accounts' FROM accounts WHERE balance < 0 AND status IS DISTINCT FROM 'blocked'
    UNION ALL
    SELECT min(run_on), 'age_payments' FROM payments JOIN days ON paid_at < run_on - INTERVAL 1 YEAR
    WHERE status = 'pending' GROUP BY payment_id
    UNION ALL
    SELECT min(run_on), 'purge_history' FROM row_changes JOIN days ON changed_at < run_on - INTERVAL 1 YEAR
    WHERE entity = 'payment' AND old_status = 'initial' GROUP BY change_id
    UNION ALL SELECT run_on, 'block_delinquent' FROM card_days WHERE at_start IS DISTINCT FROM after_block
    UNION ALL SELECT run_on, 'expire_cards' FROM card_days WHERE after_block IS DISTINCT FROM after_expiry
    UNION ALL SELECT run_on, 'block_overdrawn' FROM card_days WHERE after_expiry IS DISTINCT FROM at_end
),
runs AS (
    SELECT run_on, unnest(['close_loans', 'age_payments', 'block_delinquent', 'block_accounts', 'expire_cards',
        'block_overdrawn', 'purge_history']) AS job
    FROM days
)
SELECT run_on, job, count(changes.job) AS rows_changed FROM runs LEFT JOIN changes USING (run_on, job) GROUP BY 1, 2
