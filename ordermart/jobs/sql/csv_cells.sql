-- One row per record and declared column: the field as written, and the value that it loads as.
SELECT file_name, line_no, source_table, line_text, len(fields)::INT AS field_count,
       position, column_name, kind,
       nullif(
           if(fields[position] LIKE '"%"', replace(fields[position][2:-2], '""', '"'), fields[position]),
           ''
       ) AS field,
       CASE WHEN kind = 'text' THEN field
            WHEN kind = 'int' AND field SIMILAR TO '-?[0-9]+'
                THEN try_cast(field AS INT)::VARCHAR
            WHEN kind = 'money' AND field SIMILAR TO '-?[0-9]+(\.[0-9][0-9]?)?'
                THEN try_cast(field AS DECIMAL(10, 2))::VARCHAR
            WHEN kind = 'time' AND len(field) = 19 AND try_cast(field AS TIMESTAMP)::VARCHAR = field
                THEN field
       END AS loaded
FROM (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM source_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
)
JOIN csv_columns USING (source_table)
