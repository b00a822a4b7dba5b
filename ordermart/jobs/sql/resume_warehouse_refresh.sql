SELECT order_year, order_month, segment,
       count(*) AS fact_rows,
       count(DISTINCT order_id) AS total_orders,
       sum(price)::DOUBLE AS price_total,
       sum(product_price::DECIMAL(10, 2))::DOUBLE AS version_price_total
FROM fact_lines
GROUP BY ALL
