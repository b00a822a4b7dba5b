SELECT order_id,
       [state_index::DOUBLE, total_freight, total_weight_g, approval_delay_days, purchase_day_of_week]
           AS features,
       is_late
FROM delivery_features AS orders
JOIN index_states AS states ON states.customer_state IS NOT DISTINCT FROM orders.customer_state
