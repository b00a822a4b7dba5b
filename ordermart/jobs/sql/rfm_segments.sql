SELECT customer_unique_id, recency_score, frequency_score, rfm_score, segment
FROM rfm_snapshots
WHERE snapshot = 'now'
