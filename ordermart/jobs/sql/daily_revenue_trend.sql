SELECT *,
       sum(total_revenue) OVER (ORDER BY full_date RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(20, 2)
           AS revenue_7d,
       sum(total_revenue) OVER (PARTITION BY year(full_date) ORDER BY full_date)::DECIMAL(20, 2)
           AS revenue_ytd
FROM (
    SELECT full_date,
           count(order_id) AS total_orders,
           coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue
    FROM reporting_days
    LEFT JOIN fact_orders USING (full_date)
    GROUP BY full_date
)
