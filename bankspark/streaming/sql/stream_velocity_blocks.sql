WITH counted AS (
    SELECT card_id, ts,
        count(*) OVER (PARTITION BY card_id ORDER BY ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS n
    FROM (SELECT DISTINCT movement_id, card_id, ts FROM card_movements WHERE kind = 'withdrawal')
)
SELECT card_id, min(ts) AS blocked_at FROM counted WHERE n >= 7 GROUP BY 1
