WITH RECURSIVE asked AS (
    SELECT request_id, a.customer_id, coalesce(r.status, 'active') = 'active' AS wants_active,
        row_number() OVER (PARTITION BY a.customer_id ORDER BY request_id) AS turn
    FROM (SELECT DISTINCT * FROM requests WHERE request_type = 'new_card') r LEFT JOIN accounts a USING (account_id)
),
held AS (
    SELECT a.customer_id, count(*) AS n
    FROM cards c JOIN accounts a USING (account_id) WHERE c.status = 'active' GROUP BY 1
),
in_turn AS (
    SELECT asked.*, coalesce(n, 0) AS active_before
    FROM asked LEFT JOIN held USING (customer_id) WHERE turn = 1 AND customer_id IS NOT NULL
    UNION ALL
    SELECT asked.*, earlier.active_before + (earlier.wants_active AND earlier.active_before < 3)::INT
    FROM in_turn earlier JOIN asked ON asked.customer_id = earlier.customer_id AND asked.turn = earlier.turn + 1
)
SELECT request_id, asked.customer_id, active_before,
    CASE WHEN active_before IS NULL THEN 'unknown_account' WHEN active_before >= 3 THEN 'limit_reached'
        ELSE 'accepted' END AS outcome
FROM asked LEFT JOIN in_turn USING (request_id)
