WITH late AS (
    SELECT loan_id FROM (SELECT loan_id, remaining, unnest(installments) AS entry FROM loans)
    WHERE remaining > 0 AND entry.status = 'arrears' AND entry.due_on < '2025-04-01'
),
quarters AS (
    SELECT date_trunc('quarter', disbursed_at)::DATE AS quarter_start, count(*) AS loan_count,
        sum(principal)::DECIMAL(28, 2) AS principal_total,
        sum(greatest(remaining, 0))::DECIMAL(28, 2) AS remaining_total,
        count(*) FILTER (loan_id IN (FROM late)) AS loans_at_risk,
        coalesce(sum(remaining) FILTER (loan_id IN (FROM late)), 0)::DECIMAL(28, 2) AS remaining_at_risk
    FROM loans WHERE disbursed_at < '2025-07-01'
    GROUP BY 1
)
SELECT *,
    (((remaining_at_risk * 2000000 + remaining_total * 100)::HUGEINT // nullif(remaining_total * 200, 0)::HUGEINT)
        * 0.01)::DECIMAL(5, 2) AS at_risk_percent
FROM quarters
