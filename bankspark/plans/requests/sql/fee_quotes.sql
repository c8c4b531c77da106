WITH matched AS (
    SELECT r.request_id, r.amount, t.code AS product, t.rate AS product_rate, b.code AS band, b.rate AS band_rate
    FROM requests r
    LEFT JOIN lookups t ON t.kind = 'card_type' AND t.code = r.card_type
    LEFT JOIN lookups b ON b.kind = 'band' AND r.amount BETWEEN b.min_amount AND b.max_amount
    WHERE r.request_type = 'quote'
    QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY b.code) = 1
)
SELECT request_id,
    CASE WHEN product IS NULL THEN 'unknown_type' WHEN band IS NULL THEN 'no_band' ELSE 'quoted' END AS outcome,
    CASE WHEN outcome = 'quoted' THEN band END AS band_code,
    round(amount::DECIMAL(24, 2) * (1 + band_rate - product_rate), 2)::DECIMAL(18, 2) AS quoted_amount
FROM matched
