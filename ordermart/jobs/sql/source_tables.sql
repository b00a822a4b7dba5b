SELECT unnest(['customers', 'products', 'orders', 'order_items', 'order_payments']) AS table_name
