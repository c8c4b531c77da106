WITH owed AS (
    SELECT customer_id, sum(entry.amount) AS gross,
        sum(list_sum(list_transform(entry.receipts, lambda r: r.amount))) AS paid
    FROM (SELECT card_id, unnest(installments) AS entry FROM (SELECT DISTINCT * FROM card_movements))
    JOIN cards USING (card_id)
    WHERE entry.status = 'pending'
    GROUP BY 1
)
SELECT customer_id, coalesce(gross, 0)::DECIMAL(28, 2) AS pending_gross, coalesce(paid, 0)::DECIMAL(28, 2) AS received,
    greatest(pending_gross - received, 0)::DECIMAL(28, 2) AS pending_net
FROM customers LEFT JOIN owed USING (customer_id)
