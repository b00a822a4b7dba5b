SELECT quarter_year, count(*) AS total_orders
FROM fact_orders
JOIN reporting_days USING (full_date)
GROUP BY quarter_year
