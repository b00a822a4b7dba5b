SELECT * EXCLUDE (snapshot, segment)
FROM rfm_snapshots
WHERE snapshot = 'now'
