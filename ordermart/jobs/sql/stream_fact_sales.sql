SELECT order_purchase_date_key,
       count(*) AS fact_rows,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT cust_key) AS total_customers,
       sum(price)::DOUBLE AS price_total,
       sum(product_price::DECIMAL(10, 2))::DOUBLE AS version_price_total
FROM fact_lines
GROUP BY ALL
