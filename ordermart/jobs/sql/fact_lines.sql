-- The rows of the sales fact, without sales_key, together with all that their keys lead to.
SELECT order_id, cust_key, product_key,
       strftime(purchase_date, '%Y%m%d')::INT AS order_purchase_date_key,
       order_status, price, freight_value, payment_value, payment_type,
       year(purchase_date)::INT AS order_year,
       month(purchase_date)::INT AS order_month,
       product_id, dw_start_date, product_price, product_category_name,
       purchase_date AS full_date, order_purchase_timestamp, segment, people.customer_state
FROM dated_sales
JOIN clean_orders USING (order_id)
JOIN clean_customers USING (customer_id)
JOIN build_dim_customer AS people USING (customer_unique_id)
JOIN build_dim_product USING (product_id)
LEFT JOIN primary_payments USING (order_id)
WHERE purchase_date BETWEEN dw_start_date AND dw_end_date
