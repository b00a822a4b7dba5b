SELECT customer_state, count(*) AS total_customers
FROM build_dim_customer
GROUP BY customer_state
