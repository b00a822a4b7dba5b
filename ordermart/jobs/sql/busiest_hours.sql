SELECT row_number() OVER (ORDER BY total_orders DESC, purchase_hour)::INT AS place, *
FROM (
    SELECT hour(order_purchase_timestamp)::INT AS purchase_hour, count(*) AS total_orders
    FROM fact_orders
    JOIN reporting_days USING (full_date)
    GROUP BY purchase_hour
)
QUALIFY place <= 5
