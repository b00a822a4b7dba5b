SELECT file_name, line_no, source_table, line_text, field_count,
       CASE WHEN field_count < width THEN 'too_few_fields'
            WHEN field_count > width THEN 'too_many_fields'
            ELSE 'bad_value' END AS fault,
       if(field_count = width, first_lost, NULL) AS column_name
FROM (
    SELECT file_name, line_no, source_table, line_text, field_count,
           count(*) AS width,
           arg_min(column_name, position) FILTER (
               field IS NOT NULL AND loaded IS NULL
               AND NOT (kind = 'time' AND field = '0000-00-00 00:00:00')
           ) AS first_lost
    FROM csv_cells
    GROUP BY ALL
)
WHERE field_count <> width OR first_lost IS NOT NULL
