-- The rank-sum form of the area, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT score_name, is_late,
           rank() OVER (PARTITION BY score_name ORDER BY score)
               + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mean_rank
    FROM (
        SELECT is_late,
               COLUMNS(* EXCLUDE (order_id, customer_state, is_late))::DOUBLE,
               sum(is_late) OVER state / count(*) OVER state AS state_late_rate
        FROM delivery_features
        WINDOW state AS (PARTITION BY customer_state)
    )
    UNPIVOT (score FOR score_name IN (COLUMNS(* EXCLUDE (is_late))))
)
SELECT score_name,
       count(*) FILTER (is_late = 1) AS late_count,
       count(*) FILTER (is_late = 0) AS on_time_count,
       (sum(mean_rank * is_late) - late_count * (late_count + 1) / 2)
           / nullif(late_count * on_time_count, 0) AS auc
FROM (
    VALUES ('total_freight'), ('total_weight_g'), ('approval_delay_days'),
           ('purchase_day_of_week'), ('state_late_rate')
) AS names(score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
