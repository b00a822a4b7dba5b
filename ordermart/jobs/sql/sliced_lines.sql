SELECT 'period' AS name, * FROM fact_lines WHERE order_year = 2018 AND order_month IN (4, 5, 6)
UNION ALL
SELECT 'segment', * FROM fact_lines WHERE segment = 'Hibernating'
UNION ALL
SELECT 'state', * FROM fact_lines WHERE customer_state IN ('VK', 'ZU')
UNION ALL
SELECT 'combined', * FROM fact_lines
WHERE order_year IN (2017, 2018) AND order_month IN (10, 11, 12)
  AND segment IN ('Champions', 'Loyal Customers') AND customer_state = 'VK'
