SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       trim(lower(customer_city), ' ') AS customer_city,
       trim(upper(customer_state), ' ') AS customer_state
FROM (
    SELECT DISTINCT ON (customer_id) * FROM raw_customers ORDER BY ALL NULLS FIRST
)
WHERE customer_id IS NOT NULL
