WITH RECURSIVE identities AS (
    SELECT customer_id, 'document' AS kind, nullif(lower(trim(document_no, ' ')), '') AS value FROM customers
    UNION ALL
    SELECT customer_id, 'email', nullif(lower(trim(email, ' ')), '') FROM customers
),
links AS (
    SELECT one.customer_id AS a, other.customer_id AS b FROM identities one JOIN identities other USING (kind, value)
),
-- Only a customer without a lower neighbor can be the lowest of a group.
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers ANTI JOIN links ON a = customer_id AND b < a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id AND b > origin
)
SELECT customer_id, survivor_id, count(*) OVER (PARTITION BY survivor_id) AS group_size
FROM (SELECT customer_id, min(origin) AS survivor_id FROM reached GROUP BY 1)
