SELECT table_name, reason, count(*) AS rejected_rows
FROM (
    SELECT 'customers' AS table_name,
           CASE WHEN customer_id IS NULL THEN 'null_id'
                WHEN row_number() OVER (PARTITION BY customer_id) > 1 THEN 'duplicate_key'
           END AS reason
    FROM raw_customers
    UNION ALL
    SELECT 'products',
           CASE WHEN product_id IS NULL THEN 'null_id'
                WHEN row_number() OVER (PARTITION BY product_id) > 1 THEN 'duplicate_key' END
    FROM raw_products
    UNION ALL
    SELECT 'orders',
           CASE WHEN order_id IS NULL THEN 'null_id'
                WHEN row_number() OVER (PARTITION BY order_id) > 1 THEN 'duplicate_key' END
    FROM raw_orders
    UNION ALL
    SELECT 'orders',
           CASE WHEN customer_id IS NULL THEN 'null_customer'
                WHEN order_purchase_timestamp IS NULL THEN 'null_purchase_time' END
    FROM kept_orders
    UNION ALL
    SELECT 'order_items',
           CASE WHEN order_id IS NULL THEN 'null_id'
                WHEN product_id IS NULL THEN 'null_product'
                WHEN price IS NULL OR price <= 0 THEN 'bad_price'
                WHEN row_number() OVER (
                    PARTITION BY order_id, order_item_id, product_id IS NULL, price > 0
                ) > 1 THEN 'duplicate_key' END
    FROM raw_order_items
    UNION ALL
    SELECT 'order_payments',
           CASE WHEN order_id IS NULL THEN 'null_id'
                WHEN payment_value IS NULL OR payment_value < 0 THEN 'bad_value'
                WHEN row_number() OVER (PARTITION BY payment) > 1 THEN 'duplicate_row' END
    FROM raw_order_payments AS payment
)
WHERE reason IS NOT NULL
GROUP BY ALL
