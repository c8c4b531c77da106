WITH debts AS (
    SELECT customer_id, count(*) FILTER (remaining > 0) AS open_loans
    FROM customers LEFT JOIN accounts USING (customer_id) LEFT JOIN loans USING (account_id)
    GROUP BY 1
)
SELECT DISTINCT request_id, customer_id, open_loans,
    CASE WHEN open_loans IS NULL THEN 'unknown_customer'
        WHEN open_loans > 0 THEN 'has_debt' ELSE 'deletable' END AS outcome
FROM requests LEFT JOIN debts USING (customer_id)
WHERE request_type = 'delete_customer'
