SELECT customer_unique_id, order_id, order_purchase_timestamp,
       revenue::DECIMAL(20, 2) AS order_total_spend
FROM valid_orders
JOIN order_revenue USING (order_id)
