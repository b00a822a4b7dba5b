SELECT * EXCLUDE (update_id, changed_at, received_at), update_id, changed_at
FROM raw_order_updates
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
