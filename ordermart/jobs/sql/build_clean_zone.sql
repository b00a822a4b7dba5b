SELECT table_name, row_count AS raw_rows, clean_rows, row_count - clean_rows AS removed_rows
FROM ingest_raw_zone
JOIN (
    SELECT 'customers' AS table_name, count(*) AS clean_rows FROM clean_customers
    UNION ALL SELECT 'products', count(*) FROM clean_products
    UNION ALL SELECT 'orders', count(*) FROM clean_orders
    UNION ALL SELECT 'order_items', count(*) FROM clean_order_items
    UNION ALL SELECT 'order_payments', count(*) FROM clean_payments
) USING (table_name)
