WITH people AS (
    SELECT now.cust_key,
           coalesce(
               before.cust_key,
               (SELECT count(*) FROM build_dim_customer__earlier_orders)
                   + row_number() OVER (PARTITION BY before.cust_key IS NULL ORDER BY customer_unique_id)
           ) AS kept_key
    FROM build_dim_customer__current_orders AS now
    LEFT JOIN build_dim_customer__earlier_orders AS before USING (customer_unique_id)
)
SELECT order_year, order_month, order_status, segment,
       count(*) AS fact_rows,
       count(DISTINCT order_id) AS total_orders,
       sum(price)::DOUBLE AS price_total,
       sum(product_price::DECIMAL(10, 2))::DOUBLE AS version_price_total,
       sum(kept_key)::BIGINT AS cust_key_total,
       count(dw_end_date) AS kept_version_rows
FROM fact_lines__current_orders
JOIN people USING (cust_key)
LEFT JOIN price_versions__earlier_orders USING (product_id, dw_start_date, product_price)
GROUP BY ALL
