WITH pairs AS (
    SELECT coalesce(b.code, 'none') AS branch_code, coalesce(c.currency, 'none') AS currency,
        b.title AS branch_title, sum(p.amount)::DECIMAL(28, 2) AS paid_total
    FROM (SELECT DISTINCT * FROM payments) p
    JOIN fees f ON f.fee_id = p.fee_id
    JOIN cards c ON c.card_id = f.card_id
    LEFT JOIN lookups b ON b.kind = 'branch' AND b.code = c.branch_code
    GROUP BY 1, 2, 3
)
SELECT *,
    sum(paid_total) OVER (PARTITION BY branch_code)::DECIMAL(28, 2) AS branch_total,
    sum(paid_total) OVER (PARTITION BY currency)::DECIMAL(28, 2) AS currency_total
FROM pairs
