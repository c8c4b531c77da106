SELECT fee_id, customer_id, full_name, band_code, total_amount
FROM fees LEFT JOIN customers USING (customer_id)
WHERE band_code IS NULL OR band_code NOT IN (SELECT code FROM lookups WHERE kind = 'band')
