SELECT slice_name,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT cust_key) AS total_customers,
       (SELECT coalesce(sum(payment_value), 0)::DOUBLE
        FROM distinct_payments
        WHERE order_id IN (SELECT order_id FROM sliced_lines WHERE name = slice_name)) AS total_revenue,
       (SELECT sum(product_price::DECIMAL(10, 2))::DOUBLE / count(*)
        FROM build_dim_product
        WHERE product_key IN (SELECT product_key FROM sliced_lines WHERE name = slice_name))
           AS avg_product_price,
       sum(freight_value)::DOUBLE / count(freight_value) AS avg_freight_per_line,
       coalesce(sum(freight_value), 0)::DOUBLE / nullif(total_orders, 0) AS avg_freight_per_order
FROM (VALUES ('period'), ('segment'), ('state'), ('combined')) AS slices(slice_name)
LEFT JOIN sliced_lines ON name = slice_name
GROUP BY slice_name
