WITH screened AS (
    SELECT *,
        CASE WHEN NOT EXISTS (FROM customers c WHERE c.customer_id = r.customer_id) THEN 'unknown_customer'
            WHEN coalesce(account_type, '') NOT IN ('savings', 'checking', 'investment') THEN 'bad_type'
            WHEN EXISTS (FROM accounts a WHERE a.customer_id = r.customer_id AND a.account_type = r.account_type)
                OR row_number() OVER (PARTITION BY customer_id, account_type ORDER BY request_id) > 1 THEN 'has_type'
            ELSE 'opened' END AS outcome,
        (SELECT coalesce(max(account_id), 0) FROM accounts) + row_number() OVER (ORDER BY request_id) AS new_id
    FROM (SELECT DISTINCT * FROM requests WHERE request_type = 'open_account') r
),
opened AS (
    SELECT request_id, coalesce(amount, 0)::DECIMAL(18, 2) AS balance, coalesce(status, 'active') AS status,
        requested_at AS opened_at, new_id AS account_id
    FROM screened WHERE outcome = 'opened'
)
SELECT request_id, customer_id, account_type, outcome, o.balance, o.status, o.opened_at, o.account_id
FROM screened LEFT JOIN opened o USING (request_id)
