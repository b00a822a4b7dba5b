SELECT order_id,
       sum(freight_value)::DECIMAL(20, 2) AS total_freight,
       sum(product_weight_g)::BIGINT AS total_weight_g
FROM clean_order_items
LEFT JOIN clean_products USING (product_id)
GROUP BY order_id
