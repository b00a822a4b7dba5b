WITH marked AS (
    SELECT 'old' AS mark, * FROM fact_content
    UNION ALL
    SELECT 'new', * FROM fact_content__current_orders
    UNION ALL
    SELECT 'removed', * FROM (FROM fact_content EXCEPT ALL FROM fact_content__current_orders)
    UNION ALL
    SELECT 'added', * FROM (FROM fact_content__current_orders EXCEPT ALL FROM fact_content)
), counted AS (
    SELECT order_id,
           count(*) FILTER (mark = 'old') AS old_rows,
           count(*) FILTER (mark = 'new') AS new_rows,
           count(*) FILTER (mark = 'removed') AS removed_rows,
           count(*) FILTER (mark = 'added') AS added_rows,
           sum(CASE mark WHEN 'new' THEN price WHEN 'old' THEN -price END)::DECIMAL(20, 2) AS price_change
    FROM marked
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END
           AS change_type,
       * EXCLUDE (order_id)
FROM counted
WHERE removed_rows + added_rows > 0
