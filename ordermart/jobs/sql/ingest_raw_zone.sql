SELECT table_name,
       count(cells) AS row_count,
       count(DISTINCT cells) AS distinct_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM source_tables
LEFT JOIN raw_cells USING (table_name)
GROUP BY table_name
