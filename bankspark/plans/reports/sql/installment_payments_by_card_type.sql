WITH entries AS (SELECT card_id, unnest(installments) AS entry FROM (SELECT DISTINCT * FROM card_movements)),
paid AS (
    SELECT card_type, receipt.amount
    FROM (SELECT card_id, unnest(entry.receipts) AS receipt FROM entries) JOIN cards USING (card_id)
    WHERE receipt.paid_on BETWEEN '2020-01-01' AND '2026-01-01'
)
SELECT code AS card_type, count(amount) AS receipt_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS received
FROM lookups LEFT JOIN paid ON paid.card_type = code
WHERE kind = 'card_type'
GROUP BY 1
