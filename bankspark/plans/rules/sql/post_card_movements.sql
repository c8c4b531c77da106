WITH RECURSIVE movements AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY movement_id) AS turn
    FROM (SELECT DISTINCT movement_id, card_id, kind, amount FROM card_movements)
),
ledger (card_id, turn, outcome, balance_after) AS (
    SELECT card_id, 0::BIGINT, '', balance FROM cards
    UNION ALL
    SELECT m.card_id, m.turn,
        CASE WHEN kind NOT IN ('purchase', 'withdrawal', 'refund', 'repayment') THEN 'ignored'
            WHEN kind IN ('purchase', 'withdrawal')
                AND amount > balance_after THEN 'refused' ELSE 'posted' END AS decided,
        balance_after + CASE WHEN decided != 'posted' THEN 0
            WHEN kind IN ('refund', 'repayment') THEN amount ELSE -amount END
    FROM ledger l JOIN movements m ON m.card_id = l.card_id AND m.turn = l.turn + 1
)
SELECT movement_id, card_id, coalesce(outcome, 'unknown_card') AS outcome, balance_after
FROM movements LEFT JOIN ledger USING (card_id, turn)
