WITH uses AS (
    SELECT discount_code AS code, 'discount' AS kind, total_amount FROM fees
    UNION ALL SELECT band_code, 'band', total_amount FROM fees
)
SELECT code, kind, rate, coalesce(rate <= 0 OR rate > 1, false) AS invalid_rate, count(total_amount) AS fee_count,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS fee_total,
    CASE WHEN kind = 'discount' THEN round(fee_total * rate, 2) END::DECIMAL(28, 2) AS discount_cost
FROM lookups LEFT JOIN uses USING (code, kind)
WHERE kind IN ('discount', 'band')
GROUP BY 1, 2, 3
