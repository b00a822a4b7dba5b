SELECT count(*) AS version_count,
       count(DISTINCT product_id) AS product_count,
       count(*) FILTER (dw_end_date < dw_start_date) AS empty_versions,
       coalesce(max(versions), 0) AS most_versions
FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS versions FROM price_versions)
