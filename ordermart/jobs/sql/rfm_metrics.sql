SELECT customer_unique_id, recency, frequency, monetary
FROM rfm_snapshots
WHERE snapshot = 'now'
