WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM fact_lines)
), pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, a.baskets, b.baskets AS partner_baskets,
           count(*) AS pair_orders
    FROM members AS a
    JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY pair_orders DESC, partner_id)::INT AS place,
       partner_id, pair_orders,
       pair_orders / baskets AS confidence,
       pair_orders * (SELECT count(DISTINCT order_id) FROM members) / (baskets * partner_baskets) AS lift
FROM pairs
QUALIFY place <= 5
