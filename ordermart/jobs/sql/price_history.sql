SELECT DISTINCT product_id, purchase_date AS price_date, price
FROM dated_sales
