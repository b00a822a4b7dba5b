-- Everyone's measures, scores and segment: 'now' over all orders, 'earlier' over those before 2018.
WITH counted AS (
    SELECT *, max(order_purchase_timestamp::DATE) OVER (PARTITION BY snapshot) AS anchor
    FROM (
        SELECT 'now' AS snapshot, * FROM valid_orders
        UNION ALL
        SELECT 'earlier', * FROM valid_orders WHERE order_purchase_timestamp < TIMESTAMP '2018-01-01'
    )
), measured AS (
    SELECT snapshot, customer_unique_id,
           min(anchor - order_purchase_timestamp::DATE)::INT AS recency,
           count(*) AS frequency,
           sum(revenue)::DECIMAL(30, 2) AS monetary
    FROM counted
    JOIN order_revenue USING (order_id)
    GROUP BY snapshot, customer_unique_id
    HAVING sum(revenue) > 0
), scored AS (
    SELECT *,
           6 - ntile(5) OVER (
               PARTITION BY snapshot ORDER BY recency, customer_unique_id NULLS FIRST
           )::INT AS recency_score,
           ntile(5) OVER (
               PARTITION BY snapshot ORDER BY frequency, customer_unique_id NULLS FIRST
           )::INT AS frequency_score,
           ntile(5) OVER (
               PARTITION BY snapshot ORDER BY monetary, customer_unique_id NULLS FIRST
           )::INT AS monetary_score
    FROM measured
)
SELECT *,
       concat(recency_score, frequency_score, monetary_score) AS rfm_score,
       CASE WHEN rfm_score SIMILAR TO '5[45].' THEN 'Champions'
            WHEN rfm_score SIMILAR TO '[34][45].' THEN 'Loyal Customers'
            WHEN rfm_score SIMILAR TO '[45][23].' THEN 'Potential Loyalists'
            WHEN rfm_score SIMILAR TO '[12][34].' THEN 'At Risk'
            WHEN rfm_score SIMILAR TO '51.' THEN 'New Customers'
            WHEN rfm_score SIMILAR TO '[12][12].' THEN 'Hibernating'
            ELSE 'Others' END AS segment
FROM scored
