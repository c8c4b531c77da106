SELECT bill_id, fee_id, date_trunc('month', cutoff_on)::DATE AS month_start, amount_due,
    min(bill_id) OVER period AS first_bill_id, count(*) OVER period AS bill_count
FROM fee_bills
WINDOW period AS (PARTITION BY fee_id, date_trunc('month', cutoff_on))
QUALIFY bill_id > first_bill_id
