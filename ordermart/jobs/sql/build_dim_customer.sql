SELECT row_number() OVER (ORDER BY customer_unique_id)::INT AS cust_key,
       customer_unique_id, customer_city, customer_state,
       recency, frequency, monetary::DOUBLE AS monetary,
       recency_score, frequency_score, monetary_score, rfm_score, segment
FROM rfm_snapshots
JOIN customer_location USING (customer_unique_id)
WHERE snapshot = 'now'
