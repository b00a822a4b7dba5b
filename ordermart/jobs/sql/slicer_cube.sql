SELECT grouping(order_year, order_month, segment, customer_state)::INT AS rolled_up,
       order_year, order_month, segment, customer_state,
       count(*) AS total_orders,
       count(DISTINCT cust_key) AS total_customers,
       sum(revenue)::DOUBLE AS total_revenue,
       sum(freight)::DOUBLE AS total_freight
FROM fact_orders
GROUP BY CUBE (order_year, order_month, segment, customer_state)
HAVING count(*) > 0
