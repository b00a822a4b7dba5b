SELECT table_name,
       cells[1] AS record_id,
       CASE WHEN table_name IN ('order_items', 'order_payments') THEN cells[2] END::INT AS position_no,
       count(*) AS row_count,
       count(DISTINCT cells) AS distinct_rows
FROM raw_cells
WHERE cells[1] IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT cells) > 1
