WITH priced AS (
    SELECT account_id, count(*) AS n, sum(total_amount) AS waived FROM fees JOIN cards USING (card_id)
    WHERE band_code IN (SELECT code FROM lookups WHERE kind = 'band' AND rate IS NOT NULL)
        AND discount_code IN (SELECT code FROM lookups WHERE kind = 'discount' AND rate IS NOT NULL)
    GROUP BY 1
)
SELECT account_id, status AS old_status, abs(balance) AS written_off,
    (SELECT count(*) FROM cards c WHERE c.account_id = a.account_id AND c.status IS DISTINCT FROM 'blocked')
        AS cards_blocked,
    coalesce(n, 0) AS fees_repriced, coalesce(waived, 0)::DECIMAL(28, 2) AS fees_waived
FROM accounts a LEFT JOIN priced USING (account_id)
WHERE balance < 0
