WITH c AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (status = 'blocked') AS blocked,
        count(DISTINCT category) FILTER (category IN ('credit', 'debit')) AS categories
    FROM cards GROUP BY 1
),
a AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (account_id NOT IN (SELECT account_id FROM cards)) AS cardless
    FROM accounts GROUP BY 1
)
SELECT customer_id, full_name, coalesce(c.n, 0) AS card_count, coalesce(blocked, 0) AS blocked_cards,
    coalesce(categories, 0) = 2 AS credit_and_debit, coalesce(a.n, 0) AS account_count,
    coalesce(cardless, 0) AS cardless_accounts
FROM customers LEFT JOIN c USING (customer_id) LEFT JOIN a USING (customer_id)
