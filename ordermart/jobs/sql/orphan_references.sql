SELECT 'orders_to_customers' AS relation,
       count(*) AS rows_checked, count(lost) AS orphan_rows, count(DISTINCT lost) AS missing_ids
FROM (SELECT if(customer_id IN (SELECT customer_id FROM clean_customers), NULL, customer_id) AS lost
      FROM clean_orders)
UNION ALL
SELECT 'items_to_products', count(*), count(lost), count(DISTINCT lost)
FROM (SELECT if(product_id IN (SELECT product_id FROM clean_products), NULL, product_id) AS lost
      FROM clean_order_items)
UNION ALL
SELECT 'items_to_orders', count(*), count(lost), count(DISTINCT lost)
FROM (SELECT if(order_id IN (SELECT order_id FROM clean_orders), NULL, order_id) AS lost
      FROM clean_order_items)
UNION ALL
SELECT 'payments_to_orders', count(*), count(lost), count(DISTINCT lost)
FROM (SELECT if(order_id IN (SELECT order_id FROM clean_orders), NULL, order_id) AS lost
      FROM distinct_payments)
UNION ALL
SELECT 'orders_to_items', count(*), count(lost), count(DISTINCT lost)
FROM (SELECT if(order_id IN (SELECT order_id FROM clean_order_items), NULL, order_id) AS lost
      FROM clean_orders)
UNION ALL
SELECT 'orders_to_payments', count(*), count(lost), count(DISTINCT lost)
FROM (SELECT if(order_id IN (SELECT order_id FROM distinct_payments), NULL, order_id) AS lost
      FROM clean_orders)
