WITH types AS (
    SELECT 'patients' AS table_name, column_type FROM (DESCRIBE patients)
    UNION ALL SELECT 'treatments', column_type FROM (DESCRIBE treatments)
    UNION ALL SELECT 'visits', column_type FROM (DESCRIBE visits)
    UNION ALL SELECT 'lab_results', column_type FROM (DESCRIBE lab_results)
), sizes AS (
    SELECT table_name, count(*) AS n FROM {row_links} GROUP BY table_name
)
SELECT
    table_name,
    coalesce(max(n), 0) AS n_rows,
    count(*)::INTEGER AS n_columns,
    count_if(column_type IN ('INTEGER', 'BIGINT'))::INTEGER AS n_integer,
    count_if(column_type LIKE 'DECIMAL%')::INTEGER AS n_decimal,
    count_if(column_type = 'VARCHAR')::INTEGER AS n_text,
    count_if(column_type = 'BOOLEAN')::INTEGER AS n_boolean,
    count_if(column_type = 'DATE')::INTEGER AS n_date,
    count_if(column_type LIKE 'TIMESTAMP%')::INTEGER AS n_timestamp
FROM types
LEFT JOIN sizes USING (table_name)
GROUP BY table_name
