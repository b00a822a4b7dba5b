SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
       year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
       month(full_date)::INT AS month, day(full_date)::INT AS day,
       count(order_id) AS total_orders
FROM reporting_days
LEFT JOIN clean_orders ON order_purchase_timestamp::DATE = full_date
GROUP BY full_date
