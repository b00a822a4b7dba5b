SELECT changed_at::DATE AS change_date, order_status,
       count(DISTINCT update_id) AS update_count,
       count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_updates
FROM raw_order_updates
GROUP BY ALL
