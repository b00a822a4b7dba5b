SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
       year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
       month(full_date)::INT AS month, day(full_date)::INT AS day
FROM (
    SELECT unnest(generate_series(
        make_date(coalesce(min(year(order_purchase_timestamp)), 2016), 1, 1)::TIMESTAMP,
        make_date(coalesce(max(year(order_purchase_timestamp)), 2018), 12, 31)::TIMESTAMP,
        INTERVAL 1 DAY
    ))::DATE AS full_date
    FROM clean_orders
)
