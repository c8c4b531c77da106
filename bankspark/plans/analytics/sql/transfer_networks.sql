WITH RECURSIVE known AS (
    SELECT source_account_id AS a, target_account_id AS b FROM transfers
    WHERE a IN (SELECT account_id FROM accounts) AND b IN (SELECT account_id FROM accounts)
),
links AS (SELECT a, b FROM known UNION SELECT b, a FROM known),
-- Only an account without a lower neighbor can be the lowest of its network.
reached (account_id, origin) AS (
    SELECT account_id, account_id FROM accounts ANTI JOIN links ON a = account_id AND b < a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = account_id AND b > origin
),
labelled AS (SELECT account_id, min(origin) AS network_id FROM reached GROUP BY 1)
SELECT account_id, network_id, count(*) OVER network AS network_size,
    count(*) FILTER (status = 'blocked') OVER network AS blocked_accounts
FROM labelled JOIN accounts USING (account_id)
WINDOW network AS (PARTITION BY network_id)
