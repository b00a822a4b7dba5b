SELECT *,
       lag(product_price) OVER earlier AS previous_price,
       lag(units_per_day) OVER earlier AS previous_units_per_day
FROM (
    SELECT product_id, dw_start_date, version_price::DOUBLE AS product_price,
           (least(dw_end_date, last_day) - dw_start_date + 1)::INT AS active_days,
           count(*) AS units,
           units / active_days AS units_per_day
    FROM (SELECT *, max(purchase_date) OVER () AS last_day FROM item_price_lookup)
    GROUP BY product_id, dw_start_date, dw_end_date, version_price, last_day
)
WINDOW earlier AS (PARTITION BY product_id ORDER BY dw_start_date)
