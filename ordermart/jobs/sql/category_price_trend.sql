SELECT full_date AS month_end, product_category_name,
       count(*) AS product_count,
       sum(product_price::DECIMAL(10, 2))::DOUBLE / count(*) AS avg_price,
       min(product_price) AS min_price,
       max(product_price) AS max_price
FROM reporting_days
JOIN build_dim_product ON full_date BETWEEN dw_start_date AND dw_end_date
WHERE full_date = last_day(full_date)
GROUP BY full_date, product_category_name
