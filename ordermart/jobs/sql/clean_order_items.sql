SELECT DISTINCT ON (order_id, order_item_id) *
FROM raw_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price > 0
ORDER BY ALL NULLS FIRST
