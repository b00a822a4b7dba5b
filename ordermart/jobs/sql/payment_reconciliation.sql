SELECT order_id, order_status,
       coalesce(due, 0)::DECIMAL(20, 2) AS billed,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS paid,
       (paid - billed)::DECIMAL(20, 2) AS difference,
       CASE WHEN due IS NULL THEN 'no_items'
            WHEN revenue IS NULL THEN 'no_payments'
            WHEN difference > 0 THEN 'overpaid'
            ELSE 'underpaid' END AS finding
FROM clean_orders
LEFT JOIN (
    SELECT order_id, sum(price) + coalesce(sum(freight_value), 0) AS due
    FROM clean_order_items
    GROUP BY order_id
) USING (order_id)
LEFT JOIN order_revenue USING (order_id)
WHERE difference <> 0
