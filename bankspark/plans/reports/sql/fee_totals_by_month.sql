WITH dated AS (
    SELECT 'created' AS event, created_at::DATE AS day, total_amount AS amount, status
    FROM fees WHERE created_at IS NOT NULL
    UNION ALL SELECT 'due', due_on, total_amount, status FROM fees
    UNION ALL SELECT 'billed', cutoff_on, billed_amount, status FROM fee_bills
),
seasons AS (SELECT month(created_at) AS season, sum(total_amount) AS in_any_year FROM fees GROUP BY 1)
SELECT date_trunc('month', day)::DATE AS month_start,
    count(*) FILTER (event = 'created') AS created_count,
    count(*) FILTER (event = 'created' AND status = 'paid') AS created_paid_count,
    sum(amount) FILTER (event = 'created')::DECIMAL(28, 2) AS created_total,
    max(in_any_year)::DECIMAL(28, 2) AS same_month_total,
    sum(amount) FILTER (event = 'due')::DECIMAL(28, 2) AS due_total,
    sum(amount) FILTER (event = 'due' AND status = 'paid')::DECIMAL(28, 2) AS due_paid_total,
    coalesce(sum(amount) FILTER (event = 'billed'), 0)::DECIMAL(28, 2) AS billed_total
FROM dated LEFT JOIN seasons ON season = month(day)
GROUP BY 1
