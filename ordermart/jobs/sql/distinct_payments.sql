SELECT DISTINCT *
FROM clean_payments
