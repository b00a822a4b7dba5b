WITH early_changes AS (
    SELECT *
    FROM (
        SELECT DISTINCT product_id, purchase_date AS dw_start_date, price::DOUBLE AS product_price
        FROM dated_sales
        WHERE shipping_limit_date < TIMESTAMP '2018-01-01'
    )
    QUALIFY product_price IS DISTINCT FROM
        lag(product_price) OVER (PARTITION BY product_id ORDER BY dw_start_date, product_price)
), stored AS (
    SELECT *,
           row_number() OVER (ORDER BY product_id, dw_start_date, product_price) AS previous_key,
           lead(dw_start_date - 1, 1, DATE '9999-12-31')
               OVER (PARTITION BY product_id ORDER BY dw_start_date, product_price) AS previous_end
    FROM early_changes
)
SELECT coalesce(
           previous_key,
           (SELECT count(*) FROM stored) + row_number() OVER (
               PARTITION BY previous_key ORDER BY product_id, dw_start_date, product_price
           )
       ) AS product_key,
       previous_key, product_id, product_category_name, product_price, dw_start_date, dw_end_date,
       CASE WHEN previous_key IS NULL THEN 'inserted'
            WHEN previous_end <> dw_end_date THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM build_dim_product
LEFT JOIN stored USING (product_id, dw_start_date, product_price)
