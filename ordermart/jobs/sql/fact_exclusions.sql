SELECT CASE WHEN orders.order_id IS NULL THEN 'no_order'
            WHEN accounts.customer_id IS NULL THEN 'no_account'
            WHEN accounts.customer_unique_id IS NULL THEN 'no_person'
            WHEN cust_key IS NULL THEN 'no_spend'
            WHEN firsts IS NULL THEN 'no_first_payment'
            WHEN firsts > 1 THEN 'repeated'
            ELSE 'loaded' END AS outcome,
       count(*) AS item_count,
       count(DISTINCT items.order_id) AS order_count,
       sum(price)::DECIMAL(20, 2) AS price_total,
       sum(if(cust_key IS NULL, 0, coalesce(firsts, 1)))::BIGINT AS fact_rows
FROM clean_order_items AS items
LEFT JOIN clean_orders AS orders ON orders.order_id = items.order_id
LEFT JOIN clean_customers AS accounts ON accounts.customer_id = orders.customer_id
LEFT JOIN build_dim_customer AS people ON people.customer_unique_id = accounts.customer_unique_id
LEFT JOIN (SELECT order_id, count(*) AS firsts FROM primary_payments GROUP BY order_id) AS paid
    ON paid.order_id = items.order_id
GROUP BY outcome
