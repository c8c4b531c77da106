SELECT year(paid_at)::INT AS paid_year, quarter(paid_at)::INT AS paid_quarter,
    count(DISTINCT change_id) AS history_count, count(DISTINCT payment_id) AS payment_count
FROM (SELECT DISTINCT * FROM row_changes) JOIN (SELECT DISTINCT * FROM payments) USING (payment_id)
WHERE entity = 'payment' AND paid_at IS NOT NULL
GROUP BY ALL
