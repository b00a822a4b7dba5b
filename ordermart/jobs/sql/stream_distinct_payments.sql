SELECT *
FROM distinct_payments
