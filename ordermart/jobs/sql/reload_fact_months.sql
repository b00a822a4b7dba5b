SELECT order_year, order_month,
       min(full_date) >= DATE '2018-06-01' AS reloaded,
       count(*) AS fact_rows,
       count(DISTINCT order_id) AS total_orders,
       sum(price)::DOUBLE AS price_total,
       count(*) AS unique_keys
FROM fact_lines
GROUP BY order_year, order_month
