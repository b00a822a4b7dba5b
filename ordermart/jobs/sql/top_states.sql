SELECT row_number() OVER (ORDER BY total_customers DESC, customer_state NULLS FIRST)::INT AS place, *
FROM customers_by_state
QUALIFY place <= 5
