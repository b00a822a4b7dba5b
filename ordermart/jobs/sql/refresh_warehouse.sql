SELECT zone, table_name, row_count, total::DOUBLE AS money_total
FROM (
    SELECT 'raw' AS zone, 'customers' AS table_name, count(*) AS row_count, NULL AS total
    FROM raw_customers
    UNION ALL SELECT 'raw', 'products', count(*), NULL FROM raw_products
    UNION ALL SELECT 'raw', 'orders', count(*), NULL FROM raw_orders
    UNION ALL SELECT 'raw', 'order_items', count(*), sum(price) FROM raw_order_items
    UNION ALL SELECT 'raw', 'order_payments', count(*), sum(payment_value) FROM raw_order_payments
    UNION ALL SELECT 'clean', 'customers', count(*), NULL FROM clean_customers
    UNION ALL SELECT 'clean', 'products', count(*), NULL FROM clean_products
    UNION ALL SELECT 'clean', 'orders', count(*), NULL FROM clean_orders
    UNION ALL SELECT 'clean', 'order_items', count(*), sum(price) FROM clean_order_items
    UNION ALL SELECT 'clean', 'order_payments', count(*), sum(payment_value) FROM clean_payments
    UNION ALL SELECT 'clean', 'distinct_payments', count(*), sum(payment_value) FROM distinct_payments
    UNION ALL SELECT 'star', 'dim_product', count(*), sum(version_price) FROM price_versions
    UNION ALL SELECT 'star', 'dim_customer', count(*), sum(monetary::DECIMAL(30, 2))
              FROM build_dim_customer
    UNION ALL SELECT 'star', 'dim_date', count(*), NULL FROM reporting_days
    UNION ALL SELECT 'star', 'fact_sales', count(*), sum(price) FROM fact_lines
)
