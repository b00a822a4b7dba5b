SELECT quarter_year, sum(revenue)::DOUBLE AS total_revenue
FROM fact_orders
JOIN reporting_days USING (full_date)
GROUP BY quarter_year
