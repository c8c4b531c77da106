SELECT upper(regexp_extract(reference, '[A-Za-z]+')) AS prefix, payment_id,
    regexp_extract(reference, '[0-9]+')::BIGINT AS last_number
FROM payments
WHERE regexp_full_match(reference, '[A-Za-z]{1,10}[0-9]{1,18}')
QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY payment_id DESC) = 1
