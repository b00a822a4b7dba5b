SELECT product_id,
       price AS version_price,
       price::DOUBLE AS product_price,
       price_date AS dw_start_date,
       coalesce(
           lead(price_date) OVER (PARTITION BY product_id ORDER BY price_date, price) - 1,
           DATE '9999-12-31'
       ) AS dw_end_date
FROM price_changes
