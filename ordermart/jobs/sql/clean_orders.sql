SELECT *
FROM kept_orders
WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
