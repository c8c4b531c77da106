WITH aged AS (
    SELECT loan_id, principal, rate, (DATE '2025-06-30' - disbursed_at::DATE)::INT AS age_days,
        (principal::DECIMAL(28, 2) * 100)::HUGEINT * (rate * 1000000)::HUGEINT * greatest(age_days, 0) AS product
    FROM loans
)
SELECT loan_id, principal, rate, age_days,
    (sign(product) * ((2 * abs(product) + 365000000) // 730000000) * 0.01)::DECIMAL(18, 2) AS interest
FROM aged
