-- What the rows of the fact say, apart from their surrogate keys.
SELECT order_id, order_purchase_date_key, order_status, price, freight_value,
       payment_value, payment_type, customer_unique_id, product_id, product_price
FROM fact_lines
JOIN build_dim_customer USING (cust_key)
