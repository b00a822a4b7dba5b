SELECT coalesce(earlier.segment, 'Not Yet Customer') AS from_segment,
       later.segment AS to_segment,
       count(*) AS total_customers,
       sum(later.monetary - coalesce(earlier.monetary, 0))::DECIMAL(30, 2) AS monetary_gain
FROM rfm_snapshots AS later
LEFT JOIN rfm_snapshots AS earlier
    ON earlier.customer_unique_id = later.customer_unique_id AND earlier.snapshot = 'earlier'
WHERE later.snapshot = 'now' AND later.customer_unique_id IS NOT NULL
GROUP BY ALL
