SELECT 'fact_sales' AS table_name, order_year, order_month, 12 AS column_count, count(*) AS row_count
FROM fact_lines
GROUP BY order_year, order_month
UNION ALL SELECT 'dim_product', NULL, NULL, 10, count(*) FROM build_dim_product
UNION ALL SELECT 'dim_customer', NULL, NULL, 12, count(*) FROM build_dim_customer
UNION ALL SELECT 'dim_date', NULL, NULL, 6, count(*) FROM reporting_days
