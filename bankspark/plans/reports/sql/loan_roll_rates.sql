WITH observed AS (
    SELECT loan_id, month_end, [i FOR i IN installments IF i.paid_on IS NULL OR i.paid_on > month_end] AS unpaid,
        month_end - list_min([i.due_on FOR i IN unpaid]) AS days
    FROM loans
    JOIN (SELECT last_day(DATE '2023-07-01' + to_months(n::INT)) AS month_end FROM range(24) months (n))
        ON month_end >= disbursed_at::DATE
),
rolled AS (
    SELECT month_end,
        CASE WHEN len(unpaid) = 0 THEN 'repaid' WHEN days <= 0 THEN 'not_due' WHEN days <= 30 THEN '1_30'
            WHEN days <= 60 THEN '31_60' WHEN days <= 90 THEN '61_90' ELSE 'over_90' END AS to_bucket,
        lag(to_bucket) OVER by_month AS from_bucket,
        lag(list_sum([i.amount FOR i IN unpaid])) OVER by_month AS unpaid_before
    FROM observed
    WINDOW by_month AS (PARTITION BY loan_id ORDER BY month_end)
)
SELECT month_end, from_bucket, to_bucket, count(*) AS loan_count, sum(unpaid_before)::DECIMAL(28, 2) AS unpaid_amount,
    (loan_count / sum(loan_count) OVER (PARTITION BY month_end, from_bucket))::DOUBLE AS roll_rate
FROM rolled
WHERE from_bucket != 'repaid'
GROUP BY month_end, from_bucket, to_bucket
