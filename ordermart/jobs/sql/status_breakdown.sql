SELECT row_number() OVER (ORDER BY count(*) DESC, order_status NULLS FIRST)::INT AS place,
       order_status,
       count(*) AS total_orders
FROM fact_orders
GROUP BY order_status
