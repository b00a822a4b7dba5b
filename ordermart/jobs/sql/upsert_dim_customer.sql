SELECT * REPLACE (
    row_number() OVER (ORDER BY previous_segment IS NULL, customer_unique_id)::INT AS cust_key
)
FROM build_dim_customer
LEFT JOIN (
    SELECT customer_unique_id, segment AS previous_segment
    FROM rfm_snapshots
    WHERE snapshot = 'earlier'
) USING (customer_unique_id)
