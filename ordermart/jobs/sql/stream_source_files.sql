SELECT table_name AS source_table,
       count(*) FILTER (position = 1) AS row_count,
       count(DISTINCT loaded) FILTER (position = 1) AS distinct_ids,
       count(position) - count(loaded) AS null_cells
FROM source_tables
LEFT JOIN csv_cells AS cells ON cells.source_table = table_name
GROUP BY table_name
