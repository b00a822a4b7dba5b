SELECT order_id, sum(payment_value) AS revenue
FROM distinct_payments
GROUP BY order_id
