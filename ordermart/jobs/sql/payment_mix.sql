SELECT *,
       100 * total_revenue::DOUBLE
           / nullif(sum(total_revenue) OVER (PARTITION BY quarter_year), 0)::DOUBLE AS share_pct
FROM (
    SELECT quarter_year,
           trim(lower(payment_type), ' ') AS payment_type,
           count(*) AS total_payments,
           avg(payment_installments) AS avg_installments,
           sum(payment_value)::DECIMAL(20, 2) AS total_revenue
    FROM distinct_payments
    JOIN fact_orders USING (order_id)
    JOIN reporting_days USING (full_date)
    GROUP BY ALL
)
