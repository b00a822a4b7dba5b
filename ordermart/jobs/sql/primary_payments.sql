SELECT *
FROM distinct_payments
WHERE payment_sequential = 1
