SELECT date_trunc('month', paid_at)::DATE AS month_start,
    coalesce(sum(amount) FILTER (status = 'completed'), 0)::DECIMAL(28, 2) AS completed_total,
    coalesce(sum(amount) FILTER (status = 'pending' AND paid_at >= '2025-06-30'), 0)::DECIMAL(28, 2) AS projected,
    coalesce(sum(amount) FILTER (status = 'completed' AND paid_at >= '2025-06-30'), 0)::DECIMAL(28, 2) AS realized
FROM (SELECT DISTINCT * FROM payments)
WHERE paid_at IS NOT NULL
GROUP BY 1
