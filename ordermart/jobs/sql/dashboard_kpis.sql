SELECT (SELECT coalesce(sum(revenue), 0)::DOUBLE FROM fact_orders) AS total_revenue,
       coalesce(sum(payment_value), 0)::DOUBLE AS fact_payment_sum,
       (SELECT count(*) FROM build_dim_customer) AS total_customers,
       (SELECT sum(version_price)::DOUBLE / count(*) FROM price_versions) AS avg_product_price,
       sum(freight_value)::DOUBLE / count(freight_value) AS avg_freight_per_line,
       coalesce(sum(freight_value), 0)::DOUBLE / nullif(count(DISTINCT order_id), 0)
           AS avg_freight_per_order
FROM fact_lines
