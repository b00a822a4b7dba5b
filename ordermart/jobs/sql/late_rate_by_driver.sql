SELECT driver, band,
       count(*) AS total_orders,
       sum(is_late)::BIGINT AS late_orders,
       late_orders / total_orders AS late_rate
FROM (
    SELECT is_late, customer_state,
           (floor(total_freight / 10)::BIGINT * 10)::VARCHAR AS total_freight,
           (floor(total_weight_g / 1000)::BIGINT * 1000)::VARCHAR AS total_weight_g,
           approval_delay_days::VARCHAR AS approval_delay_days,
           purchase_day_of_week::VARCHAR AS purchase_day_of_week
    FROM delivery_features
)
UNPIVOT INCLUDE NULLS (band FOR driver IN (COLUMNS(* EXCLUDE (is_late))))
GROUP BY driver, band
