SELECT customer_unique_id, order_id, order_status, order_purchase_timestamp
FROM clean_orders
JOIN clean_customers USING (customer_id)
WHERE order_status <> 'canceled'
