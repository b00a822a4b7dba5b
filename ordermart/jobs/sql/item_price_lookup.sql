SELECT order_id, order_item_id, product_id, purchase_date, price,
       version_price, dw_start_date, dw_end_date
FROM dated_sales
JOIN price_versions USING (product_id)
WHERE purchase_date BETWEEN dw_start_date AND dw_end_date
