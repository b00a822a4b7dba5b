SELECT count(*) FILTER (is_late = 1) AS late_count,
       count(*) FILTER (is_late = 0) AS on_time_count,
       late_count / nullif(on_time_count, 0) AS late_ratio
FROM delivery_features
