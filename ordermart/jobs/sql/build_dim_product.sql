SELECT row_number() OVER (ORDER BY product_id, dw_start_date, product_price) AS product_key,
       product_id, product_category_name,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       product_price, dw_start_date, dw_end_date
FROM price_versions
LEFT JOIN clean_products USING (product_id)
