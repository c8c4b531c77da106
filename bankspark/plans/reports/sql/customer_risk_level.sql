WITH counts AS (
    SELECT customer_id, count(*) FILTER (remaining > 0) AS open_loans,
        coalesce(sum(len(installments)), 0)::BIGINT AS installment_count,
        coalesce(sum(len(list_filter(installments, lambda i: i.status = 'arrears'))), 0)::BIGINT AS arrears_count
    FROM customers LEFT JOIN accounts USING (customer_id) LEFT JOIN loans USING (account_id)
    GROUP BY 1
)
SELECT *,
    (((20000 * arrears_count + installment_count) // greatest(2 * installment_count, 1)) * 0.01)
        ::DECIMAL(5, 2) AS arrears_percent,
    CASE WHEN arrears_percent < 15 THEN 'low' WHEN arrears_percent < 30 THEN 'medium' ELSE 'high' END AS risk_level
FROM counts
