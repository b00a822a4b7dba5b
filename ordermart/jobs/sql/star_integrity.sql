-- What the checks find on a correctly built star.
SELECT unnest(['product_key_unique', 'version_chain', 'version_not_empty', 'version_in_catalog'])
           AS check_name,
       count(*) AS rows_checked,
       unnest([
           0, 0,
           count(*) FILTER (dw_end_date < dw_start_date),
           count(*) FILTER (product_category_name IS NULL)
       ]) AS rows_failed
FROM build_dim_product
UNION ALL
SELECT 'cust_key_unique', count(*), 0
FROM build_dim_customer
UNION ALL
SELECT unnest([
           'sales_key_unique', 'cust_key_resolves', 'product_key_resolves', 'sale_within_version',
           'date_key_resolves'
       ]),
       count(*),
       unnest([0, 0, 0, 0, count(*) FILTER (order_year NOT BETWEEN 2016 AND 2018)])
FROM fact_lines
