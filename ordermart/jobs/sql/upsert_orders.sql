SELECT *, NULL::BIGINT AS update_id, 'unchanged' AS change_type
FROM clean_orders
ANTI JOIN stream_order_upserts USING (order_id)
UNION ALL
SELECT latest.* EXCLUDE (changed_at),
       CASE WHEN stored.order_id IS NULL THEN 'inserted'
            WHEN latest.order_id IN (
                SELECT order_id FROM (
                    SELECT * EXCLUDE (update_id, changed_at) FROM stream_order_upserts
                    INTERSECT
                    SELECT * FROM clean_orders
                )
            ) THEN 'unchanged'
            ELSE 'updated' END
FROM stream_order_upserts AS latest
LEFT JOIN clean_orders AS stored ON stored.order_id = latest.order_id
