SELECT customer_unique_id, customer_city, customer_state
FROM clean_customers
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id) = 1
