SELECT 'customers' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM raw_customers
UNION ALL SELECT 'products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_products
UNION ALL SELECT 'orders', [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_orders
UNION ALL SELECT 'order_items', [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_order_items
UNION ALL SELECT 'order_payments', [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_order_payments
