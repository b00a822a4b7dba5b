SELECT order_id, customer_state,
       coalesce(total_freight, 0)::DECIMAL(20, 2) AS total_freight,
       coalesce(total_weight_g, 0) AS total_weight_g,
       coalesce(order_approved_at::DATE - order_purchase_timestamp::DATE, 0)::INT
           AS approval_delay_days,
       (dayofweek(order_purchase_timestamp) + 1)::INT AS purchase_day_of_week,
       (order_delivered_customer_date > order_estimated_delivery_date)::INT AS is_late
FROM clean_orders
LEFT JOIN clean_customers USING (customer_id)
LEFT JOIN order_logistics USING (order_id)
WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
