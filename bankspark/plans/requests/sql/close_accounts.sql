WITH priced AS (
    SELECT account_id FROM fees JOIN cards USING (card_id)
    WHERE band_code IN (SELECT code FROM lookups WHERE kind = 'band' AND rate IS NOT NULL)
        AND discount_code IN (SELECT code FROM lookups WHERE kind = 'discount' AND rate IS NOT NULL)
)
SELECT account_id, status AS old_status, balance AS old_balance,
    (SELECT count(*) FROM cards c WHERE c.account_id = a.account_id AND c.status IS DISTINCT FROM 'closed')
        AS cards_closed,
    (SELECT count(*) FROM priced p WHERE p.account_id = a.account_id AND a.balance != 0) AS fees_repriced
FROM accounts a
WHERE rtrim(account_number, ' ') IN (
    SELECT rtrim(account_number, ' ') FROM requests WHERE request_type = 'close_account'
)
