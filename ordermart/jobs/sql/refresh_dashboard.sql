SELECT 'kpi' AS visual, label, figure, NULL::DOUBLE AS share_pct
FROM (SELECT COLUMNS(* EXCLUDE (fact_payment_sum))::DOUBLE FROM dashboard_kpis)
UNPIVOT INCLUDE NULLS (figure FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'avg_price_by_category', * EXCLUDE (version_count), NULL FROM avg_price_by_category
UNION ALL SELECT 'segment_share', * FROM segment_share
UNION ALL SELECT 'quarterly_revenue', *, NULL FROM quarterly_revenue
UNION ALL SELECT 'customers_by_state', *, NULL FROM customers_by_state
