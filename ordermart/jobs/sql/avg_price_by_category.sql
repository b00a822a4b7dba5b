SELECT product_category_name,
       count(*) AS version_count,
       sum(product_price::DECIMAL(10, 2))::DOUBLE / count(*) AS avg_product_price
FROM build_dim_product
GROUP BY product_category_name
