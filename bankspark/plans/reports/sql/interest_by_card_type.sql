WITH charges AS (
    SELECT card_type, unnest(interest_charges, recursive := true)
    FROM cards WHERE card_type IN (SELECT code FROM lookups WHERE kind = 'card_type')
)
SELECT card_type, date_trunc('month', charged_on)::DATE AS month_start, sum(amount)::DECIMAL(28, 2) AS interest_total,
    mean_charge
FROM charges JOIN (SELECT card_type, avg(amount)::DOUBLE AS mean_charge FROM charges GROUP BY 1) USING (card_type)
GROUP BY ALL
