SELECT segment, count(*) AS total_customers, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM build_dim_customer
GROUP BY segment
