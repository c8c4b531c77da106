WITH steps AS (
    SELECT DISTINCT movement_id, card_id, kind IN ('purchase', 'withdrawal') AS is_debit, amount
    FROM card_movements WHERE kind IN ('purchase', 'withdrawal', 'refund', 'repayment')
),
folded AS (
    SELECT card_id, count(*) AS n,
        list_reduce(
            list({'amount': amount, 'is_debit': is_debit, 'refused': 0} ORDER BY movement_id),
            lambda card, step: CASE
                WHEN NOT step.is_debit THEN struct_update(card, amount := card.amount + step.amount)
                WHEN step.amount > card.amount THEN struct_update(card, refused := card.refused + 1)
                ELSE struct_update(card, amount := card.amount - step.amount) END,
            {'amount': balance, 'is_debit': false, 'refused': 0}
        ) AS closing
    FROM steps JOIN cards USING (card_id)
    GROUP BY card_id, balance
)
SELECT card_id, closing.amount::DECIMAL(18, 2) AS closing_balance, n - closing.refused AS posted_count,
    closing.refused::BIGINT AS refused_count
FROM folded
