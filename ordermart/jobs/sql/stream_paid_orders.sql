SELECT DISTINCT payments.*, order_purchase_timestamp
FROM distinct_payments AS payments
JOIN raw_orders USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
