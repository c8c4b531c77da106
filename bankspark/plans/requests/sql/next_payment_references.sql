WITH asked AS (
    SELECT DISTINCT request_id,
        CASE WHEN regexp_full_match(reference, '[A-Za-z]{1,10}') THEN upper(reference) END AS prefix
    FROM requests WHERE request_type = 'reference'
),
series AS (
    SELECT upper(regexp_extract(reference, '[A-Za-z]+')) AS prefix,
        arg_max(regexp_extract(reference, '[0-9]+'), payment_id)::BIGINT AS latest
    FROM payments WHERE regexp_full_match(reference, '[A-Za-z]+[0-9]{1,18}')
    GROUP BY 1
)
SELECT request_id, prefix, CASE WHEN prefix IS NOT NULL THEN coalesce(latest, 0) END AS last_number,
    prefix || printf('%03d', last_number + row_number() OVER (PARTITION BY prefix ORDER BY request_id)) AS new_reference
FROM asked LEFT JOIN series USING (prefix)
