SELECT items.*, order_purchase_timestamp::DATE AS purchase_date
FROM clean_order_items AS items
JOIN clean_orders USING (order_id)
