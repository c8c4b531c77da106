SELECT customer_id, full_name, count(*) AS charge_count, sum(charge.amount)::DECIMAL(28, 2) AS interest_total
FROM (SELECT customer_id, unnest(interest_charges) AS charge FROM cards) JOIN customers USING (customer_id)
WHERE year(charge.charged_on) = 2025
GROUP BY ALL
