SELECT seller_id,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (missed) AS missed_deadlines,
       count(DISTINCT order_id) FILTER (is_late = 1) AS late_orders,
       count(DISTINCT order_id) FILTER (missed AND is_late = 1) AS late_after_missed_deadline
FROM (
    SELECT *, order_delivered_carrier_date > shipping_limit_date AS missed
    FROM clean_order_items
    JOIN clean_orders USING (order_id)
    JOIN delivery_features USING (order_id)
)
GROUP BY seller_id
