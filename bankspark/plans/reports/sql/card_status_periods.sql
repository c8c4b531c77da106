WITH islands AS (
    SELECT card_id, change_id, changed_at, new_status AS status,
        row_number() OVER (PARTITION BY card_id ORDER BY change_id)
            - row_number() OVER (PARTITION BY card_id, new_status ORDER BY change_id) AS island
    FROM (SELECT DISTINCT * FROM row_changes WHERE entity = 'card' AND card_id IS NOT NULL)
),
periods AS (
    SELECT card_id, status, min(change_id) AS first_id, arg_min(changed_at, change_id) AS valid_from,
        count(*) AS change_count
    FROM islands GROUP BY card_id, status, island
)
SELECT card_id, row_number() OVER in_order::INT AS period_no, status, valid_from,
    lead(valid_from) OVER in_order AS valid_to, change_count
FROM periods
WINDOW in_order AS (PARTITION BY card_id ORDER BY first_id)
