WITH days AS (SELECT DATE '2023-07-01' + n::INT AS day FROM range(731) offsets (n)),
entries AS MATERIALIZED (
    SELECT row_number() OVER () AS entry_no, * FROM (
        SELECT card_id, ts::DATE AS bought_on, unnest(installments) AS entry
        FROM (SELECT DISTINCT * FROM card_movements)
        WHERE card_id IN (SELECT card_id FROM cards WHERE category = 'credit')
    )
),
received AS (
    SELECT entry_no, day, sum(receipt.amount) AS paid
    FROM (SELECT entry_no, unnest(entry.receipts) AS receipt FROM entries) JOIN days ON receipt.paid_on <= day
    GROUP BY ALL
),
owed AS (
    SELECT card_id, day, sum(greatest(entry.amount - coalesce(paid, 0), 0)) AS owed
    FROM entries JOIN days ON bought_on <= day LEFT JOIN received USING (entry_no, day)
    GROUP BY ALL
),
debts AS (
    SELECT card_id, credit_limit, day, coalesce(owed, 0)::DECIMAL(28, 2) AS debt
    FROM cards CROSS JOIN days LEFT JOIN owed USING (card_id, day)
)
SELECT card_id, date_trunc('month', day)::DATE AS month_start, arg_max(debt, day) AS closing_debt,
    max(debt) AS peak_debt,
    (((sum(debt) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(28, 2) AS average_debt,
    sum((debt > credit_limit)::INT)::INT AS days_over_limit,
    CASE WHEN credit_limit > 0 THEN closing_debt::DOUBLE / credit_limit::DOUBLE END AS utilization
FROM debts
GROUP BY card_id, credit_limit, month_start
HAVING peak_debt > 0
