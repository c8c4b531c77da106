WITH RECURSIVE asked AS (
    SELECT request_id, requested_at, document_no, row_number() OVER (ORDER BY request_id) AS turn,
        ['e' || lower(trim(email, ' ')), 'd' || lower(trim(document_no, ' '))] AS identities,
        CASE WHEN full_name IS NULL OR email IS NULL OR document_no IS NULL OR card_type IS NULL
                OR account_id IS NULL OR amount IS NULL OR due_on IS NULL THEN 'missing_value'
            WHEN lower(trim(email, ' ')) IN (SELECT lower(trim(email, ' ')) FROM customers)
                OR lower(trim(document_no, ' ')) IN (SELECT lower(trim(document_no, ' ')) FROM customers)
                    THEN 'duplicate'
        END AS refusal,
        account_id IN (SELECT account_id FROM accounts)
            AND card_type IN (SELECT code FROM lookups WHERE kind = 'card_type') AS is_known
    FROM (SELECT DISTINCT * FROM requests WHERE request_type = 'onboard')
),
in_turn (turn, outcome, taken) AS (
    SELECT 0::BIGINT, '', []::VARCHAR[]
    UNION ALL
    SELECT asked.turn,
        coalesce(refusal, CASE WHEN list_has_any(taken, identities) THEN 'duplicate'
            WHEN NOT is_known THEN 'unknown_reference' ELSE 'onboarded' END) AS decided,
        CASE WHEN decided = 'onboarded' THEN taken || identities ELSE taken END
    FROM in_turn JOIN asked ON asked.turn = in_turn.turn + 1
),
onboarded AS (
    SELECT turn, right(trim(document_no, ' '), 4) AS last_four,
        (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY turn) AS customer_id
    FROM asked JOIN in_turn USING (turn) WHERE outcome = 'onboarded'
)
SELECT request_id, outcome, customer_id, sha256(customer_id || strftime(requested_at, '%Y-%m-%d')) AS card_token,
    last_four
FROM asked JOIN in_turn USING (turn) LEFT JOIN onboarded USING (turn)
