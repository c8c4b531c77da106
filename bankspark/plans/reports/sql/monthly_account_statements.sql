WITH t AS (SELECT DISTINCT * FROM transfers WHERE ts IS NOT NULL AND amount > 0),
legs AS (
    SELECT transfer_id, ts, target_account_id AS account_id, amount AS received, 0 AS sent FROM t
    UNION ALL
    SELECT transfer_id, ts, source_account_id, 0, amount::DECIMAL(28, 2) + charge FROM t
),
months AS (
    SELECT account_id, date_trunc('month', ts)::DATE AS month_start, count(DISTINCT transfer_id) AS transfer_count,
        sum(received)::DECIMAL(28, 2) AS money_in, sum(sent)::DECIMAL(28, 2) AS money_out
    FROM legs GROUP BY 1, 2
),
closed AS (
    SELECT m.*, a.balance - (
        SELECT coalesce(sum(later.money_in - later.money_out), 0)
        FROM months later WHERE later.account_id = m.account_id AND later.month_start > m.month_start
    ) AS closing
    FROM months m JOIN accounts a ON a.account_id = m.account_id
)
SELECT * EXCLUDE (closing), (closing - money_in + money_out)::DECIMAL(28, 2) AS opening_balance,
    closing::DECIMAL(28, 2) AS closing_balance
FROM closed
