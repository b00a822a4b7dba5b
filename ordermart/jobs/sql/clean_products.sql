SELECT * REPLACE (
    coalesce(trim(lower(product_category_name), ' '), 'unknown') AS product_category_name,
    CASE WHEN product_weight_g > 0 THEN product_weight_g END AS product_weight_g,
    CASE WHEN product_length_cm > 0 THEN product_length_cm END AS product_length_cm,
    CASE WHEN product_height_cm > 0 THEN product_height_cm END AS product_height_cm,
    CASE WHEN product_width_cm > 0 THEN product_width_cm END AS product_width_cm
)
FROM (
    SELECT DISTINCT ON (product_id) * FROM raw_products ORDER BY ALL NULLS FIRST
)
WHERE product_id IS NOT NULL
