SELECT *, count(*) AS duplicate_count
FROM clean_payments
GROUP BY ALL
HAVING count(*) > 1
