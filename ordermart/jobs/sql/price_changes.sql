SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY price_date, price) AS previous_price
FROM price_history
QUALIFY price IS DISTINCT FROM previous_price
