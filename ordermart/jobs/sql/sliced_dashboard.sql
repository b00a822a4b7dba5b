SELECT slice_name, 'kpi' AS visual, label, figure, NULL::DOUBLE AS share_pct
FROM (SELECT slice_name, COLUMNS(* EXCLUDE (slice_name, total_orders))::DOUBLE FROM sliced_kpis)
UNPIVOT INCLUDE NULLS (figure FOR label IN (COLUMNS(* EXCLUDE (slice_name))))
UNION ALL
SELECT name, 'avg_price_by_category', product_category_name,
       sum(product_price::DECIMAL(10, 2))::DOUBLE / count(*), NULL
FROM (SELECT DISTINCT name, product_key, product_category_name, product_price FROM sliced_lines)
GROUP BY name, product_category_name
UNION ALL
SELECT name, 'segment_share', segment, count(DISTINCT cust_key),
       100 * count(DISTINCT cust_key) / sum(count(DISTINCT cust_key)) OVER (PARTITION BY name)
FROM sliced_lines
GROUP BY name, segment
UNION ALL
SELECT name, 'customers_by_state', customer_state, count(DISTINCT cust_key), NULL
FROM sliced_lines
GROUP BY name, customer_state
UNION ALL
SELECT name, 'quarterly_revenue', quarter_year, sum(revenue)::DOUBLE, NULL
FROM (SELECT DISTINCT name, order_id FROM sliced_lines)
JOIN fact_orders USING (order_id)
JOIN reporting_days USING (full_date)
GROUP BY name, quarter_year
