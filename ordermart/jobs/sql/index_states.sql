SELECT customer_state,
       count(*) AS total_orders,
       row_number() OVER (ORDER BY customer_state IS NULL, count(*) DESC, customer_state)::INT - 1
           AS state_index
FROM delivery_features
GROUP BY customer_state
