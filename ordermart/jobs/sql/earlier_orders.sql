SELECT *
FROM clean_orders
WHERE order_purchase_timestamp < TIMESTAMP '2018-06-16'
