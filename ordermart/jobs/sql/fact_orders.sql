SELECT order_id, cust_key, order_status, order_year, order_month, full_date,
       order_purchase_timestamp, segment, customer_state,
       coalesce(revenue, 0) AS revenue,
       coalesce(sum(freight_value), 0) AS freight
FROM fact_lines
LEFT JOIN order_revenue USING (order_id)
GROUP BY ALL
