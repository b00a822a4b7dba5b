SELECT (SELECT count(*) FROM build_dim_customer) AS total_customers,
       count(*) AS total_orders,
       (200 * count(*) + count(DISTINCT cust_key)) // nullif(2 * count(DISTINCT cust_key), 0) / 100
           AS avg_orders_per_customer
FROM fact_orders
