WITH counted AS (
    SELECT card_id, ts,
        count(*) OVER (PARTITION BY card_id ORDER BY ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS n,
        count(*) OVER (PARTITION BY card_id, ts::DATE) AS that_day
    FROM (SELECT DISTINCT movement_id, card_id, ts FROM card_movements WHERE kind = 'withdrawal')
)
SELECT card_id, status AS old_status, min(ts) AS blocked_at, max(n) AS peak_count,
    min(ts::DATE) FILTER (that_day >= 7) AS first_full_day
FROM counted JOIN cards USING (card_id)
WHERE n >= 7
GROUP BY 1, 2
