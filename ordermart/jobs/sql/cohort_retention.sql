WITH purchases AS (
    SELECT *,
           date_trunc('month', order_purchase_timestamp)::DATE AS month,
           min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM order_spend
    WHERE customer_unique_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM purchases
    GROUP BY cohort_month
)
SELECT cohort_month,
       date_diff('month', cohort_month, month)::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_unique_id) AS active_customers,
       active_customers / cohort_size AS retention,
       sum(order_total_spend)::DECIMAL(30, 2) AS total_spend
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
