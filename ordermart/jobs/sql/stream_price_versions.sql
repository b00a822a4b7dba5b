SELECT product_id, product_price, dw_start_date, dw_end_date
FROM price_versions
