SELECT * EXCLUDE (update_id, change_type)
FROM upsert_orders
