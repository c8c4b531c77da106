WITH f AS (
    SELECT card_id, count(*) AS n, count(*) FILTER (status = 'overdue') AS overdue,
        sum(installment_count) FILTER (fee_id IN (SELECT fee_id FROM fee_bills)) AS installments
    FROM fees GROUP BY 1
),
b AS (SELECT card_id, sum(billed_amount) AS billed FROM fee_bills JOIN fees USING (fee_id) GROUP BY 1),
p AS (
    SELECT card_id, sum(amount) AS paid,
        sum(amount) FILTER (paid_at::DATE BETWEEN '2024-01-01' AND '2027-01-01') AS in_period
    FROM (SELECT DISTINCT * FROM payments WHERE status = 'completed') JOIN fees USING (fee_id)
    GROUP BY 1
)
SELECT card_id, coalesce(n, 0) AS fee_count, coalesce(overdue, 0) AS overdue_fees,
    installments::BIGINT AS billed_installments, billed::DECIMAL(28, 2) AS billed_total,
    coalesce(paid, 0)::DECIMAL(28, 2) AS paid_total, coalesce(in_period, 0)::DECIMAL(28, 2) AS paid_in_period
FROM cards LEFT JOIN f USING (card_id) LEFT JOIN b USING (card_id) LEFT JOIN p USING (card_id)
