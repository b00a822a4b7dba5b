"""The eight standard reports as a single SQL query over the registered tables."""

from __future__ import annotations

from string import Template

from pyspark.sql import DataFrame

from ordermart.reports.standard import DEFAULT_TOP_N
from ordermart.sources.catalog import CatalogDatabase

# Both references to the "orders" CTE read it in full and unfiltered, so Spark deduplicates the
# fact table to order grain only once.
_REPORT_SUITE_SQL = """
WITH orders AS (
    SELECT DISTINCT order_id, cust_key, order_status, order_purchase_date_key AS date_key
    FROM $fact_sales
), headline AS (
    SELECT coalesce(sum(orders), 0) AS orders, count(*) AS buyers
    FROM (SELECT count(*) AS orders FROM orders GROUP BY cust_key)
), figures AS (
    SELECT 'total_customers' AS report, STRING(NULL) AS label, DOUBLE(count(*)) AS figure
    FROM dim_customer
    UNION ALL
    SELECT stack(2,
        'total_orders', STRING(NULL), DOUBLE(orders),
        'avg_orders_per_customer', STRING(NULL),
            DOUBLE(round(try_divide(CAST(orders AS DECIMAL(20, 0)), buyers), 2))
    )
    FROM headline
    UNION ALL
    SELECT 'top_states', customer_state, count(*)
    FROM dim_customer
    GROUP BY customer_state
    UNION ALL
    SELECT 'top_categories', product_category_name, sum(units)
    FROM (SELECT product_key, count(*) AS units FROM fact_sales GROUP BY product_key)
    JOIN dim_product USING (product_key)
    WHERE product_category_name IS NOT NULL
    GROUP BY product_category_name
    UNION ALL
    SELECT report, label, count(*)
    FROM orders
    LEFT JOIN {purchases} USING (order_id)
    LEFT JOIN dim_date USING (date_key)
    LATERAL VIEW stack(3,
        'status_breakdown', orders.order_status,
        'quarterly_orders', concat(year, '-Q', quarter),
        'busiest_hours', IF(year IS NULL, NULL, STRING(hour(order_purchase_timestamp)))
    ) AS report, label
    WHERE label IS NOT NULL OR report = 'status_breakdown'
    GROUP BY report, label
), placed AS (
    SELECT report,
           row_number() OVER (
               PARTITION BY report
               ORDER BY IF(report = 'quarterly_orders', 0, figure) DESC,
                        IF(report = 'busiest_hours', lpad(label, 2, '0'), label)
           ) AS place,
           label, figure
    FROM figures
)
SELECT *
FROM placed
WHERE place <= :top OR report IN ('quarterly_orders', 'status_breakdown')
"""


def build_report_suite(
    catalog: CatalogDatabase,
    purchases_df: DataFrame,
    top: int = DEFAULT_TOP_N,
    buckets: int = 0,
) -> DataFrame:
    """Build all standard reports with columns ``report``, ``place``, ``label`` and ``figure``.

    The star schema stores only the purchase date, so the hour comes from the clean
    ``purchases_df``. If that table is bucketed, pass its bucket count as ``buckets`` so that a
    single shuffle both deduplicates the fact table to order grain and co-partitions it for the join.
    """
    repartition_sql = (
        f"(SELECT /*+ REPARTITION({buckets}, order_id) */ * FROM fact_sales)"
    )
    query = Template(_REPORT_SUITE_SQL).substitute(
        fact_sales=repartition_sql if buckets else "fact_sales"
    )
    return catalog.sql(query, {"top": top}, purchases=purchases_df)
