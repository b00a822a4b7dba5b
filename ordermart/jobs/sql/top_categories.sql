SELECT row_number() OVER (ORDER BY count(*) DESC, product_category_name)::INT AS place,
       product_category_name,
       count(*) AS total_products_sold
FROM fact_lines
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
QUALIFY place <= 5
