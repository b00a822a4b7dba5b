SELECT segment,
       row_number() OVER (PARTITION BY segment ORDER BY units DESC, product_category_name)::INT
           AS place,
       product_category_name, units, price_total,
       (units / sum(units) OVER (PARTITION BY segment))
           / (sum(units) OVER (PARTITION BY product_category_name) / sum(units) OVER ()) AS lift
FROM (
    SELECT segment, product_category_name, count(*) AS units, sum(price)::DOUBLE AS price_total
    FROM fact_lines
    WHERE product_category_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
