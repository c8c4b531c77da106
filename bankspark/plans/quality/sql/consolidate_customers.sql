WITH RECURSIVE identities AS (
    SELECT customer_id, 'document' AS kind, nullif(lower(trim(document_no, ' ')), '') AS value FROM customers
    UNION ALL
    SELECT customer_id, 'email', nullif(lower(trim(email, ' ')), '') FROM customers
),
links AS (
    SELECT one.customer_id AS a, other.customer_id AS b FROM identities one JOIN identities other USING (kind, value)
),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers ANTI JOIN links ON a = customer_id AND b < a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id AND b > origin
),
owners AS (SELECT customer_id, min(origin) AS owner FROM reached GROUP BY ALL),
rekeys AS (
    SELECT DISTINCT customer_id AS owner, new_customer_id FROM requests WHERE request_type = 'rekey'
    QUALIFY request_id = min(request_id) OVER (PARTITION BY customer_id)
        AND request_id = min(request_id) OVER (PARTITION BY new_customer_id)
        AND new_customer_id NOT IN (SELECT customer_id FROM customers)
),
deletions AS (
    SELECT DISTINCT customer_id AS owner, true AS deleted FROM requests
    WHERE request_type = 'delete_customer' AND customer_id NOT IN (
        SELECT owner FROM loans JOIN accounts USING (account_id) JOIN owners USING (customer_id) WHERE remaining > 0
    )
)
SELECT customer_id,
    CASE WHEN owner != customer_id THEN 'merged' WHEN deleted THEN 'deleted' ELSE 'rekeyed' END AS fate,
    if(deleted, NULL, coalesce(new_customer_id, owner)) AS current_id,
    (owner != customer_id)::INT + (deleted IS NULL AND new_customer_id IS NOT NULL)::INT AS changes
FROM owners LEFT JOIN deletions USING (owner) LEFT JOIN rekeys USING (owner)
WHERE deleted OR changes > 0
