SELECT card_id, ts::DATE AS withdrawn_on, count(*) AS withdrawal_count, sum(amount)::DECIMAL(28, 2) AS withdrawn_total
FROM (SELECT DISTINCT movement_id, card_id, ts, amount FROM card_movements WHERE kind = 'withdrawal')
GROUP BY 1, 2
HAVING count(*) >= 7
