SELECT payment_id, payment_status, count(*) AS allocation_count, payment_amount_gbp,
    sum(allocated_amount_gbp) AS allocated_gbp, sum(allocated_amount_local) - payment_amount_local AS excess_local,
    allocated_gbp - payment_amount_gbp AS excess_gbp
FROM clean_billing_payments JOIN clean_payment_allocations USING (payment_id)
GROUP BY payment_id, payment_status, payment_amount_local, payment_amount_gbp
HAVING count(*) FILTER (allocation_status = 'Over Applied') = 0 AND (excess_local > 0.01 OR excess_gbp > 0.01)
