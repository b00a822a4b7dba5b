SELECT unnest(['total_customers', 'total_orders', 'avg_orders_per_customer']) AS report,
       1 AS place,
       NULL::VARCHAR AS label,
       unnest([total_customers, total_orders, avg_orders_per_customer]) AS figure
FROM headline_counts
UNION ALL SELECT 'top_states', * FROM top_states
UNION ALL SELECT 'quarterly_orders', rank() OVER (ORDER BY quarter_year)::INT, * FROM quarterly_orders
UNION ALL SELECT 'top_categories', * FROM top_categories
UNION ALL SELECT 'busiest_hours', place, purchase_hour::VARCHAR, total_orders FROM busiest_hours
UNION ALL SELECT 'status_breakdown', * FROM status_breakdown
